"""A distributed row limit that avoids collapsing the data into a single partition."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import materialize


def cap_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` unchanged if it has at most ``max_rows`` rows, otherwise exactly ``max_rows`` of them.

    ``limit`` would send every retained row through one task. Instead, this oversamples slightly, assigns
    row IDs without a shuffle, and uses per-partition counts to find the cutoff ID.
    """
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    total_rows = df.count()
    if total_rows <= max_rows:
        return df
    sample_size = max_rows + 10 * math.sqrt(max_rows) + 100
    sampled_df = df.sample(min(1.0, sample_size / total_rows), seed=0)
    indexed_df = materialize(
        sampled_df.withColumn("_number", F.monotonically_increasing_id())
    )
    partition_stats = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.min("_number").alias("first"), F.count("*").alias("rows")
    )
    remaining = max_rows
    for first_id, row_count in sorted(
        partition_stats.select("first", "rows").collect()
    ):
        if remaining <= row_count:
            return (
                indexed_df.filter(F.col("_number") < first_id + remaining)
                .drop("_number")
                .hint("rebalance")
            )
        remaining -= row_count
    raise RuntimeError("the input lost rows while it was being capped")
