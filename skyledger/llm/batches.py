"""Pass rows to Python workers in batches sized to balance throughput and memory use."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import default_settings


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python workers to a few megabytes.

    Several off-heap buffers grow to the batch size, and at Spark's default they use more memory than a small heap.
    """
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def map_group_chunks(
    df: DataFrame,
    group_column: str,
    target_rows: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, sorted by the integer column ``group_column``.

    A chunk ends with the group in which it reaches ``target_rows``. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _iter_group_chunks(batches, group_column, target_rows))

    # Set the partition count explicitly: AQE would coalesce partitions by byte size, a poor proxy for compute cost here.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, group_column)
        .sortWithinPartitions(group_column)
        .mapInArrow(process_partition, schema)
    )


def _iter_group_chunks(
    batches: Iterable[pa.RecordBatch], group_column: str, target_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        group_ids = buffer[group_column].to_numpy()
        while (
            len(group_ids) > target_rows and group_ids[target_rows - 1] != group_ids[-1]
        ):
            split_idx = np.searchsorted(group_ids, group_ids[target_rows - 1], "right")
            yield buffer.slice(0, split_idx)
            buffer = buffer.slice(split_idx)
            group_ids = group_ids[split_idx:]
    if buffer is not None and buffer.num_rows:
        yield buffer


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[starts, starts + counts)`` into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )
