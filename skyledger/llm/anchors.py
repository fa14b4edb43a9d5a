"""Split texts into segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (winnowing; Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's contents, and adjacent windows usually share it.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENT_SCHEMA = "key binary, origin int, start int, end int, anchor long, sightings int, digest binary"
_SEGMENT_ARROW_TYPES = (
    pa.binary(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.int64(),
    pa.int32(),
    pa.binary(),
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**14
_DIGEST_BYTES = 16


def segment_by_anchors(spans_df: DataFrame, window: int, choices: int) -> DataFrame:
    """Split ``spans_df`` (``key``, ``origin``, ``content``) so that each ``window`` of bytes is in exactly one segment.

    Each window selects its anchor from ``choices`` substrings; fewer choices mean longer substrings. ``start`` and
    ``end`` are offset by ``origin``, and ``digest`` is a hash of the segment's bytes. ``sightings`` counts the anchor
    positions selected by the segment's windows. A segment can contain duplicate windows only if it exceeds one.
    """

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(window, choices)
        spans = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        segments = (segment for span in spans for segment in segmenter.segments(*span))
        while rows := list(islice(segments, _ROWS_PER_BATCH)):
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), _SEGMENT_ARROW_TYPES)
            ]
            yield pa.record_batch(
                columns,
                names=[field.split()[0] for field in _SEGMENT_SCHEMA.split(",")],
            )

    return spans_df.select("key", "origin", "content").mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


class _Segmenter:
    def __init__(self, window: int, choices: int):
        self.window, self.choices = window, choices
        max_bytes = _WINDOWS_PER_BATCH + window
        self.positions = np.arange(max_bytes, dtype=np.uint64)
        self.position_mask = np.uint64(2 ** max_bytes.bit_length() - 1)
        self.powers = np.uint64(_HASH_MULTIPLIER) ** (self.positions + np.uint64(1))
        self.inverse_powers = (
            np.uint64(pow(_HASH_MULTIPLIER, -1, 2**64)) ** self.positions
        )

    def segments(self, key: bytes, origin: int, content: bytes) -> Iterator[tuple]:
        for offset in range(0, len(content) - self.window + 1, _WINDOWS_PER_BATCH):
            chunk, base = (
                content[offset : offset + _WINDOWS_PER_BATCH + self.window - 1],
                origin + offset,
            )
            for start, end, anchor, anchor_count in zip(
                *(column.tolist() for column in self._cut(chunk))
            ):
                digest = hashlib.sha256(chunk[start:end]).digest()[:_DIGEST_BYTES]
                yield key, origin, base + start, base + end, anchor, anchor_count, digest

    def _cut(self, chunk: bytes) -> tuple[np.ndarray, ...]:
        hashes = self._rolling_hashes(chunk, self.window - self.choices + 1)
        minimizers = _sliding_minimum(
            hashes & ~self.position_mask | self.positions[: len(hashes)], self.choices
        )
        starts = _find_run_starts(minimizers)
        anchors = hashes[minimizers[starts] & self.position_mask].view(np.int64)
        # Periodic text repeats the same anchor at every step. Merge these runs, up to a bounded length.
        first_runs = _find_run_starts(anchors, starts // self.choices)
        stops = np.concatenate((starts[first_runs[1:]], [len(minimizers)]))
        anchor_counts = np.concatenate((first_runs[1:], [len(starts)])) - first_runs
        return (
            starts[first_runs],
            stops + self.window - 1,
            anchors[first_runs],
            anchor_counts,
        )

    def _rolling_hashes(self, chunk: bytes, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(chunk, np.uint8) * self.powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        return (prefix_sums[length:] - prefix_sums[:-length]) * self.inverse_powers[
            : len(prefix_sums) - length
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[0] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start.nonzero()[0]
