"""Compute the longest common prefix (LCP) array from the Burrows-Wheeler transform (BWT).

Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), stopping at a threshold. The text is treated
as circular, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from skyledger.llm.batches import expand_ranges

_KEY_BYTES = 8


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a circular byte string, sorted by at least the first ``depth`` bytes of each suffix."""
    size = len(text)
    rank_bits = size.bit_length()
    ranks_per_key = min(8 * _KEY_BYTES // rank_bits, 4)
    keys = np.ndarray(
        size, ">u8", np.resize(text, size + _KEY_BYTES), strides=1
    ).astype(np.uint64)
    ranks = np.empty(size, np.uint32)
    sorted_bytes = _KEY_BYTES
    while True:
        order = np.argsort(keys)
        if sorted_bytes >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.cumsum(
            np.append(False, keys[1:] != keys[:-1]), dtype=np.uint32
        )
        keys = ranks.astype(np.uint64)
        for step in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -step * sorted_bytes)
        sorted_bytes *= ranks_per_key


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``threshold`` bytes.

    Suffixes that share a prefix form an interval. Intervals are extended backward one byte at a time, breadth
    first. The first interval to end at a boundary determines the LCP value there, and only those intervals
    are extended further.
    """
    runs = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, threshold, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([len(bwt)])
    for length in range(threshold):
        low, high = runs.extend_backward(low, high)
        is_new = lcp[high] == threshold
        low, high = low[is_new], high[is_new]
        if not len(low):
            break
        lcp[high] = length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT, which makes a wide interval over near-duplicates as cheap as a narrow one."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self.run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.start = np.flatnonzero(is_run_start).astype(np.int32)
        self.end = np.append(self.start[1:], np.int32(len(bwt)))
        symbols = bwt[self.start]
        by_symbol = np.argsort(symbols, kind="stable")
        # The LF mapping shifts all suffixes in a run by the same offset.
        self.shift = np.empty_like(self.start)
        self.shift[by_symbol] = (
            np.cumsum((self.end - self.start)[by_symbol]) - self.end[by_symbol]
        )
        same_symbol_idx = np.flatnonzero(np.diff(symbols[by_symbol]) == 0)
        prev_runs = by_symbol[same_symbol_idx]
        next_runs = by_symbol[same_symbol_idx + 1]
        self.previous_end, self.next_start = np.zeros_like(self.start), np.full_like(
            self.start, len(bwt)
        )
        self.previous_end[next_runs], self.next_start[prev_runs] = (
            self.end[prev_runs],
            self.start[next_runs],
        )

    def extend_backward(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of all their one-byte left extensions."""
        first_run = self.run_at[low]
        interval, run = expand_ranges(first_run, self.run_at[high - 1] - first_run + 1)
        low = low[interval]
        high = high[interval]
        shift = self.shift[run]
        lows = (np.maximum(self.start[run], low) + shift)[self.previous_end[run] <= low]
        highs = (np.minimum(self.end[run], high) + shift)[self.next_start[run] >= high]
        return np.sort(lows), np.sort(highs)


def find_repeat_starts(
    text: np.ndarray, candidate_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions in ``candidate_mask`` whose ``length``-byte substring also starts at another candidate."""
    suffixes = sort_suffixes(text, length)
    substring_ids = np.cumsum(compute_lcp_array(text[suffixes - 1], length) < length)
    is_candidate = candidate_mask[suffixes]
    suffixes = suffixes[is_candidate]
    substring_ids = substring_ids[is_candidate]
    return np.sort(suffixes[np.bincount(substring_ids)[substring_ids] > 1])
