"""Shard a corpus along a Hilbert curve, so that a filter on any of several columns skips most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from skyledger.llm.frames import select_with_passthrough, restore
from skyledger.llm.ordering import number_rows, with_prefix_sum
from skyledger.operators.scaling.reuse import evaluate_once

_MAX_BITS = 10


def assign_shards(
    table: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    then_by: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the consecutive zero-based row number within the shard.

    Each of the ``dimensions`` is quantised into ``2**bits`` roughly equal-frequency bins, computed over all rows.
    Rows are sorted by Hilbert index and the ``then_by`` columns, then split into ranges whose row counts differ by
    at most one. With a ``weight`` column the ranges have equal total weight instead, to within the largest weight.

    Nulls sort first in each dimension, and a weight that is null or below one counts as one. Tied rows, including
    duplicates, get adjacent slots and may span a shard boundary, so shards stay balanced however many rows share
    a bin. With fewer rows than shards, some shards are empty. Empty input produces empty output.
    """
    if shards < 1 or not 1 <= bits <= _MAX_BITS or not 1 <= len(dimensions) * bits < 64:
        raise ValueError(
            f"there must be shards and dimensions, with 1 to {_MAX_BITS} bits each and under 64 in all"
        )
    axes = {f"axis_{i}": F.col(name) for i, name in enumerate(dimensions)}
    tiebreakers = {f"tie_{i}": F.col(name) for i, name in enumerate(then_by)}
    rows = select_with_passthrough(
        table,
        **axes,
        **tiebreakers,
        weight=F.greatest(F.col(weight), F.lit(1)) if weight else F.lit(1),
    )
    indexed = rows.withColumn(
        "curve_index",
        _hilbert_index_column(_quantize_axes(rows, list(axes), bits), bits),
    )
    numbered = number_rows(indexed, "curve_index", *tiebreakers)
    sharded = (
        _shard_by_weight(numbered, shards)
        if weight
        else _shard_by_count(numbered, shards)
    )
    return restore(
        sharded,
        table,
        curve_index=F.col("curve_index"),
        shard=F.col("shard").cast("int"),
        slot=F.col("position") - F.col("first"),
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    Returns the manifest: each shard's row count (``rows``) and the minimum and maximum of each dimension.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    ranges = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return written.groupBy("shard").agg(F.count("*").alias("rows"), *ranges)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one row of cell coordinates per axis (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_set, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _hilbert_index_column(cells: Sequence[Column], bits: int) -> Column:
    num_axes = len(cells)

    @F.arrow_udf(LongType())
    def hilbert_index_udf(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(-1, num_axes).T, bits)
        )

    return hilbert_index_udf(F.array(*cells))


def _quantize_axes(rows: DataFrame, axes: Sequence[str], bits: int) -> list[Column]:
    """Return an equal-frequency bin expression for each axis, binning each value by the mid-rank of its rows."""
    masked_axes = [
        F.when(F.col("axis") == name, F.col(name)).alias(name) for name in axes
    ]
    counts = (
        rows.select(*axes, F.explode(F.lit(list(axes))).alias("axis"))
        .groupBy("axis", *masked_axes)
        .count()
    )
    cumulative_counts = with_prefix_sum(number_rows(counts, "axis", *axes), "count")
    # Each axis counts every row once, so the prefix sum is a multiple of the row count at the start of each axis.
    total = max(rows.count(), 1)
    bin_index = F.floor(
        (F.col("before") % total + F.col("count") / 2) * 2**bits / total
    )
    bin_minimums = cumulative_counts.groupBy("axis", bin_index.alias("cell")).agg(
        *(F.min(name).alias(name) for name in axes)
    )
    lower_bounds = sorted(bin_minimums.collect(), key=lambda bound: bound["cell"])

    def quantize_axis(name: str) -> Column:
        axis_bounds = [bound for bound in lower_bounds if bound[name] is not None]
        edges = F.lit([bound[name] for bound in axis_bounds]).cast(
            ArrayType(rows.schema[name].dataType)
        )
        edge_count = F.size(F.filter(edges, lambda edge: edge <= F.col(name)))
        return F.lit([0, *(bound["cell"] for bound in axis_bounds)])[edge_count]

    return [quantize_axis(name) for name in axes]


def _shard_by_count(numbered: DataFrame, shards: int) -> DataFrame:
    total = max(numbered.count(), 1)
    with_shard = numbered.withColumn(
        "shard", F.expr(f"position * {shards} div {total}")
    )
    return with_shard.withColumn(
        "first", F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    )


def _shard_by_weight(numbered: DataFrame, shards: int) -> DataFrame:
    weights = numbered.select("slice", "position", "weight")
    total = weights.agg(F.sum("weight")).first()[0] or 1
    shard = F.floor((F.col("before") + F.col("weight") / 2) * shards / total).alias(
        "shard"
    )
    boundaries = (
        with_prefix_sum(weights, "weight")
        .groupBy(shard)
        .agg(F.min("position"))
        .collect()
    )
    shard_ids, shard_starts = np.array(sorted(boundaries), np.int64).reshape(-1, 2).T

    @F.arrow_udf("struct<shard: long, first: long>")
    def lookup_shard(positions: pa.Array) -> pa.Array:
        idx = np.searchsorted(shard_starts, positions.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [shard_ids[idx], shard_starts[idx]], ["shard", "first"]
        )

    return evaluate_once(numbered, run=lookup_shard("position")).select("*", "run.*")
