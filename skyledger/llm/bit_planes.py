"""Bit-sliced Hamming distance: compare one fingerprint with 64 others at a time using vertical bit planes."""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import expand_ranges

BITS = 64

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(_LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 2**14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words along the last axis. The inverse of ``unpack_bits``."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )[..., 0]


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < stops[i]`` whose fingerprints differ in at most ``radius`` bits."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = pack_bits(unpack_bits(padded).T.reshape(BITS, -1, _LANES))
    probes = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_block = (probes + 1) // _LANES
    block_counts = (stops[probes] - 1) // _LANES - first_block + 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // _COMPARISONS_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(len(probes)), split_points):
        range_idx, block = expand_ranges(first_block[batch], block_counts[batch])
        probe, base = probes[batch][range_idx], block * _LANES
        start_mask, stop_mask = (
            _LOWER_LANE_MASKS[np.clip(bound - base, 0, _LANES)]
            for bound in (probe + 1, stops[probe])
        )
        match_idx, lane_masks = _filter_within_radius(
            planes, fingerprints[probe], block, stop_mask & ~start_mask, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe[match_idx[row]], base[match_idx[row]] + lane


def _filter_within_radius(
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's ``active_lanes``. Return the indices and lane masks of matching comparisons.

    ``counters[k]`` holds bit k of 64 distances. Counters are biased so that they overflow once the radius is exceeded.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    comparison_idx = np.arange(len(probe))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][block] ^ -(probe >> np.uint64(bit) & np.uint64(1))
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two difference planes and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(active_lanes)
            state = (comparison_idx, probe, block, active_lanes, *counters)
            comparison_idx, probe, block, active_lanes, *counters = (
                values[active_idx] for values in state
            )
            if not len(active_idx):
                break
    return comparison_idx, active_lanes
