"""Spark session setup for the CLI, and default settings for caller-provided sessions."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default 1 MB minimum shuffle partition takes about a second of JSON parsing, which leaves cores idle.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k"
}

_SETTINGS = {
    **SMALL_PARTITION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters skip whole row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. These two settings let the clones share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it.

    Results don't depend on these settings: every job also works in a caller-provided session.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but doesn't split large ones in an aggregation.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        num_partitions = min(
            math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), _MAX_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(num_partitions, 2 * spark.sparkContext.defaultParallelism),
        )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
