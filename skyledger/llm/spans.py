"""Text span utilities. ``start`` is zero-based and ``end`` is exclusive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per ``key`` with its sorted ``spans``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.select("key", "start", "end", group_start.alias("opening"))
        .select("key", F.max("opening").over(window).alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_gaps(
    starts: Column,
    ends: Column,
    length: Column,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func(position, size)`` to the gaps before, between and after sorted spans. Positions are one-based."""
    return F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, length),
        lambda gap_start, gap_end: func(
            gap_start + 1, F.greatest(gap_end - gap_start, F.lit(0))
        ),
    )


def byte_gaps(content: Column, starts: Column, ends: Column) -> Column:
    """Extract the gaps of a binary column, cast to strings for concatenation. The cast preserves every byte."""
    return map_gaps(
        starts,
        ends,
        F.length(content),
        lambda pos, size: F.substring(content, pos, size).cast("string"),
    )
