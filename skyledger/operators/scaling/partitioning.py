"""Partitioning helpers that balance rows across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.thresholds import max_group_rows
from skyledger.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan with few input splits across idle cores before expensive per-row work.

    Adaptive query execution picks the partition count by data size, so a small input stays one task and
    one file. A scan that already has enough parallelism is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if 2 * df.rdd.getNumPartitions() <= parallelism else df


def with_range_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition ``df`` by ``order_cols`` into slices of roughly equal size, with the ID in ``slice``.

    Boundaries come from a sample, so a hot key gets many slices even if all its rows share one timestamp.
    Sampling scans ``df`` an extra time, so it should be aggregated, cached or materialized. A window or
    grouping that includes ``slice`` then needs no further shuffle.
    """
    sliced_df = df.repartitionByRange(*order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    # Hash partitioning could put several slices of a hot key back in the same partition.
    return sliced_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "slice"
    )


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task and ``transform_large`` to the rest, then union."""
    max_rows = max_group_rows(df.sparkSession)
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > max_rows)
    )
    if large_groups.isEmpty():
        return transform_small(df)
    joined_df = join_lookup(df, large_groups, group_cols)
    is_small = F.col("_size").isNull()
    return transform_small(joined_df.filter(is_small).drop("_size")).unionByName(
        transform_large(joined_df.filter(~is_small).drop("_size"))
    )
