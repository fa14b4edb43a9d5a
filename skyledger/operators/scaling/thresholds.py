"""Size thresholds above which operators switch to a large-data plan. Both are read from the session config."""

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.skyledger.broadcastBytes"
GROUP_ROWS_SETTING = "spark.skyledger.maxGroupRows"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, at which one side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 * 2**20)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "200000"))
