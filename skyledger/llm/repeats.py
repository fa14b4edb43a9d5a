"""Exact substring deduplication: remove every long repeated byte string from a corpus without a global suffix array.

Texts are split into segments keyed by anchor, so that all occurrences of a string share an anchor. Anchors that
occur once cannot belong to a repeat, and identical segments are deduplicated. The rest are partitioned into blocks
of bounded size, and each block's Burrows-Wheeler transform identifies suffixes with a long enough common prefix.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.anchors import segment_by_anchors
from skyledger.llm.batches import map_group_chunks, small_arrow_batches
from skyledger.llm.burrows_wheeler import find_repeat_starts
from skyledger.llm.frames import select_with_passthrough, restore, write_and_reload
from skyledger.llm.spans import byte_gaps, merge_spans
from skyledger.llm.text import null_to_empty, text_key
from skyledger.operators.scaling.joins import join_lookup, join_sparse_lookup
from skyledger.workspace import cached, materialize

# Strings of this length rarely match by chance, even in a very large corpus.
_INITIAL_ANCHOR_BYTES = 64
_NARROWING_FACTOR = 16


def remove_repeats(
    documents: DataFrame, min_length: int = 400, block_segments: int = 1024
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a repeated substring of ``min_length`` UTF-8 bytes.

    Every occurrence is removed, including overlapping ones and those within one text; matches never span texts.
    Adds ``repeated_spans`` (maximal, as byte offsets), ``kept_bytes``, and ``kept_text``, in which partially
    removed characters are replaced with U+FFFD.

    Each suffix array covers fewer than three times ``block_segments`` segments, each shorter than three times
    ``min_length``. A skewed anchor with more distinct segments than that, such as one in a very common passage,
    is split using longer anchors.

    Null is treated as empty. Texts shorter than ``min_length`` are unchanged, and long texts are never truncated.
    Duplicate rows count as repeats, so the text is removed from both. IDs are ignored, and empty input produces
    empty output.
    """
    if min_length < 1 or block_segments < 1:
        raise ValueError("min_length and block_segments must be at least 1")
    rows = select_with_passthrough(
        documents, key=text_key("text"), content=null_to_empty("text").cast("binary")
    )
    span_dfs = _iter_repeated_spans(
        rows.select("key", F.lit(0).alias("origin"), "content"),
        min_length,
        block_segments,
    )
    with_spans = join_sparse_lookup(
        rows, materialize(merge_spans(reduce(DataFrame.union, span_dfs))), ["key"]
    )
    spans = F.coalesce("spans", F.array())
    kept_content = F.array_join(
        byte_gaps(F.col("content"), spans["start"], spans["end"]), ""
    )
    return restore(
        with_spans,
        documents,
        repeated_spans=spans,
        kept_bytes=kept_content.cast("binary"),
        kept_text=F.make_valid_utf8(kept_content),
    )


def _iter_repeated_spans(
    fragments: DataFrame, min_length: int, block_segments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of repeated spans (``key``, ``start``, ``end``), lengthening anchors until none is skewed."""
    find_repeats = partial(_find_repeats_in_block, min_length=min_length)
    window_size = min_length - min(_INITIAL_ANCHOR_BYTES, (min_length + 1) // 2) + 1
    while True:
        segments = _filter_shared_anchors(
            segment_by_anchors(fragments, min_length, window_size)
        )
        first_location = F.min(F.struct("key", "origin", "start", "end")).alias("place")
        distinct_segments = write_and_reload(
            segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"), first_location
            ),
            "distinct",
        )
        duplicate_digests = distinct_segments.filter(F.col("copies") > 1).select(
            "digest"
        )
        yield join_lookup(segments, duplicate_digests, ["digest"], "semi").select(
            "key", "start", "end"
        ).distinct()

        blocks = materialize(
            _assign_blocks(
                distinct_segments, block_segments, can_narrow=window_size > 1
            )
        )
        assigned = write_and_reload(
            _with_content(
                join_lookup(distinct_segments, blocks, ["anchor"], "inner"), fragments
            ),
            "blocks",
        )
        searchable = assigned.filter(F.col("block").isNotNull())
        fragments = assigned.filter(F.col("block").isNull()).drop("block")
        yield map_group_chunks(
            searchable,
            "block",
            block_segments,
            find_repeats,
            "key binary, start int, end int",
        )
        if blocks.filter(F.col("block").isNull()).isEmpty():
            return
        window_size = max(window_size // _NARROWING_FACTOR, 1)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once. Most are dropped, so filter before writing to shared storage."""
    with small_arrow_batches(segments.sparkSession), cached(
        segments, StorageLevel.DISK_ONLY
    ):
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        shared_anchors = materialize(
            anchor_counts.filter(F.col("sightings") > 1).select("anchor")
        )
        return write_and_reload(
            join_lookup(segments, shared_anchors, ["anchor"], "semi").drop("sightings"),
            "candidates",
        )


def _assign_blocks(
    distinct_segments: DataFrame, block_segments: int, can_narrow: bool
) -> DataFrame:
    """Assign a ``block`` to each anchor that has a non-duplicated segment, or null if it has too many segments.

    Anchors are ordered by position in the first text that contains them. This co-locates the overlapping segments
    of near duplicates in one block, where their shared bytes are indexed once.
    """
    anchors = (
        distinct_segments.groupBy("anchor")
        .agg(
            F.count("*").alias("segments"),
            F.min("copies").alias("fewest_copies"),
            F.min("place").alias("first"),
        )
        .filter(F.col("fewest_copies") == 1)
    )
    segment_count = F.when(
        (F.col("segments") <= block_segments) | F.lit(not can_narrow), F.col("segments")
    )
    prefix_sum = (
        F.sum(segment_count).over(
            Window.partitionBy("first.key").orderBy("first.start")
        )
        - segment_count
    )
    block = F.when(
        segment_count.isNotNull(),
        F.xxhash64("first.key", F.floor(prefix_sum / block_segments)),
    )
    return anchors.select("anchor", block.alias("block"))


def _with_content(segments: DataFrame, fragments: DataFrame) -> DataFrame:
    """Extract the bytes at each segment's ``place`` as a new fragment, using one copy of its source fragment."""
    ranges = F.collect_list(F.struct("block", "place.start", "place.end")).alias("cuts")
    ranges_by_fragment = materialize(
        segments.groupBy("place.key", "place.origin").agg(ranges)
    )
    sources = join_lookup(
        fragments, ranges_by_fragment, ["key", "origin"], "inner"
    ).dropDuplicates(["key", "origin"])
    content = F.substring(
        "content", F.col("start") - F.col("origin") + 1, F.col("end") - F.col("start")
    )
    exploded = sources.select("key", "origin", "content", F.inline("cuts"))
    return exploded.select("block", "key", "start", content).toDF(
        "block", "key", "origin", "content"
    )


def _find_repeats_in_block(block: pa.Table, min_length: int) -> pa.RecordBatch:
    keys, origins, contents = zip(*_merge_overlapping_segments(block))
    sizes = np.array([len(content) for content in contents])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(contents), np.uint8)
    starts = find_repeat_starts(
        text, np.arange(len(text)) + min_length <= np.repeat(ends, sizes), min_length
    )
    fragment_idx = np.searchsorted(ends, starts, "right")
    is_span_start = (np.diff(starts, prepend=0) > min_length) | (
        np.diff(fragment_idx, prepend=-1) > 0
    )
    text_offsets = (starts + (origins + sizes - ends)[fragment_idx]).astype(np.int32)
    return pa.record_batch(
        {
            "key": pa.array(keys, pa.binary()).take(fragment_idx[is_span_start]),
            "start": text_offsets[is_span_start],
            "end": text_offsets[np.roll(is_span_start, -1)] + min_length,
        }
    )


def _merge_overlapping_segments(block: pa.Table) -> list[tuple[bytes, int, bytearray]]:
    merged, current_key, current_end = [], None, 0
    for key, origin, content in sorted(
        zip(*(block[name].to_pylist() for name in ("key", "origin", "content")))
    ):
        if key != current_key or origin > current_end:
            current_key = key
            current_end = origin
            buffer = bytearray()
            merged.append((key, origin, buffer))
        buffer += content[current_end - origin :]
        current_end = origin + len(content)
    return merged
