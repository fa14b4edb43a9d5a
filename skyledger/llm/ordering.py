"""Global row numbers and prefix sums, computed without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import write_and_reload
from skyledger.workspace import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the row number within a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort and materialize the rows, adding a consecutive zero-based ``position`` and a range partition id, ``slice``.

    Range boundaries are sampled. The input partition id breaks ties, so rows with equal sort keys can still be
    split across partitions.
    """
    sort_keys = [*order_by, "_task"]
    sorted_df = (
        df.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    position_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id() % 2**_ROW_BITS,
    }
    materialized_df = write_and_reload(
        sorted_df.drop("_task").withColumns(position_cols), "ordered"
    )
    return _add_partition_offsets(
        materialized_df, F.lit(1), "position", F.col("position")
    )


def with_prefix_sum(numbered_df: DataFrame, weight_col: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col``, to the output of ``number_rows``."""
    running_total = F.sum(weight_col).over(
        Window.partitionBy("slice").orderBy("position")
    )
    return _add_partition_offsets(
        numbered_df, F.col(weight_col), "before", running_total - F.col(weight_col)
    )


def _add_partition_offsets(
    df: DataFrame, weight: Column, output_col: str, local_offset: Column
) -> DataFrame:
    # One row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    totals = df.groupBy("slice").agg(F.sum(weight).alias("_total"))
    partition_offset = F.sum("_total").over(Window.orderBy("slice")) - F.col("_total")
    offsets = materialize(totals.select("slice", partition_offset.alias("_earlier")))
    return (
        df.join(F.broadcast(offsets), "slice")
        .withColumn(output_col, local_offset + F.col("_earlier"))
        .drop("_earlier")
    )
