"""Topic partition statistics, and consumer group lag based on committed offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, MINUTE, floor_time, hour_bucket
from skyledger.operators.scaling.joins import filter_by_keys
from skyledger.operators.scaling.runs import find_runs
from skyledger.operators.views import with_group_percentage
from skyledger.workspace import materialize

_CONSUMER_KEYS = ["group_id", "topic_partition"]
_BLOCK_KEYS = ["topic_partition", "block"]


def partition_balance(messages_df: DataFrame) -> DataFrame:
    """Return each partition's message count, bytes, peak rate per minute, missing offset count and share of messages."""
    per_minute_df = messages_df.groupBy(
        "topic_partition", floor_time(F.col("broker_timestamp"), MINUTE)
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("value"))).alias("bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
    partition_stats_df = per_minute_df.groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.max("messages").alias("peak_per_minute"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.max("last_offset") - F.min("first_offset") + 1 - F.sum("messages")).alias(
            "missing_offsets"
        ),
    )
    return with_group_percentage(partition_stats_df, "messages", [])


def _latest_offset() -> Column:
    return F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias(
        "next_offset"
    )


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if that commit was a rewind."""
    return commits_df.groupBy(*_CONSUMER_KEYS).agg(_latest_offset())


def commit_rewinds(commits_df: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset. ``replayed_offsets`` counts the offsets to be reprocessed."""
    committed_df = commits_df.groupBy(*_CONSUMER_KEYS, "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    rewind_size = F.col("next_offset") - F.col("next_value")
    return find_runs(
        committed_df,
        _CONSUMER_KEYS,
        "committed_at",
        "next_offset",
        keep=rewind_size > 0,
    ).select(
        *_CONSUMER_KEYS,
        F.col("next_at").alias("rewound_at"),
        F.col("next_offset").alias("from_offset"),
        F.col("next_value").alias("to_offset"),
        rewind_size.alias("replayed_offsets"),
    )


def consumer_lag_history(messages_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition at the end of every hour, including idle hours.

    Hours run from a partition's first message to the last message or commit on any partition. ``end_offset`` is one
    past the last offset received, and ``lag`` counts the retained offsets before it that were not yet committed.
    A group with no commit for a partition lags by that partition's entire offset range.
    """
    by_hour = messages_df.groupBy(
        "topic_partition", hour_bucket(F.col("broker_timestamp")).alias("hour")
    )
    offset_ranges_df = materialize(
        by_hour.agg(
            F.min("topic_offset").alias("first_offset"),
            (F.max("topic_offset") + 1).alias("end_offset"),
        )
    )
    committed_df = commits_df.groupBy(
        *_CONSUMER_KEYS, hour_bucket(F.col("committed_at")).alias("hour")
    ).agg(_latest_offset())
    cumulative_window = (
        Window.partitionBy(*_CONSUMER_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_offsets = {
        "first_offset": F.min("first_offset").over(cumulative_window),
        "end_offset": F.max("end_offset").over(cumulative_window),
        "next_offset": F.last("next_offset", ignorenulls=True).over(cumulative_window),
    }
    lag = F.greatest(
        F.col("end_offset") - F.greatest("next_offset", "first_offset"), F.lit(0)
    )
    last_hour = (
        offset_ranges_df.select("hour")
        .union(committed_df.select("hour"))
        .agg(F.max("hour"))
        .scalar()
    )
    first_hours_df = offset_ranges_df.groupBy("topic_partition").agg(
        F.min("hour").alias("first_hour")
    )
    epoch_seconds = F.sequence(
        F.unix_seconds("first_hour"), F.unix_seconds("last_hour"), F.lit(HOUR)
    )
    hour_spine = F.transform(
        epoch_seconds, lambda seconds: F.timestamp_seconds(seconds)
    )
    return (
        first_hours_df.withColumns(
            {
                "last_hour": last_hour,
                "groups": commits_df.agg(F.collect_set("group_id")).scalar(),
            }
        )
        .select("topic_partition", "groups", F.explode(hour_spine).alias("hour"))
        .join(offset_ranges_df, ["topic_partition", "hour"], "left")
        .withColumn("group_id", F.explode("groups"))
        .join(committed_df, [*_CONSUMER_KEYS, "hour"], "full")
        .withColumns(running_offsets)
        .filter(F.col("end_offset").isNotNull())
        .select(*_CONSUMER_KEYS, "hour", "end_offset", "next_offset", lag.alias("lag"))
    )


def consumer_backlog(
    messages_df: DataFrame, commits_df: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Return the pending message count and oldest pending arrival time per consumer group and partition.

    A topic has few partitions, so joining messages to groups on partition would fan out the rows and
    skew them onto a few tasks. Instead, offsets are pre-aggregated in blocks of ``2 ** block_bits``. Blocks
    after the committed offset are counted in full, and only the block containing it is checked row by row.
    """
    offsets_df = messages_df.withColumn(
        "block", F.shiftright("topic_offset", block_bits)
    )
    blocks_df = materialize(
        offsets_df.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("pending"),
            F.min("broker_timestamp").alias("broker_timestamp"),
        )
    )
    partitions = blocks_df.agg(F.collect_set("topic_partition")).scalar()
    groups_df = (
        commits_df.select("group_id").distinct().withColumn("partitions", partitions)
    )
    committed_df = materialize(
        groups_df.select(
            "group_id", F.explode("partitions").alias("topic_partition")
        ).join(get_committed_offsets(commits_df), _CONSUMER_KEYS, "left")
    )
    current_block = F.shiftright("next_offset", block_bits)
    later_blocks_df = blocks_df.join(committed_df, "topic_partition").filter(
        current_block.isNull() | (F.col("block") > current_block)
    )
    positions_df = committed_df.withColumn("block", current_block)
    current_block_pending_df = (
        filter_by_keys(offsets_df, positions_df, _BLOCK_KEYS)
        .join(positions_df, _BLOCK_KEYS)
        .filter(F.col("topic_offset") >= F.col("next_offset"))
    )
    columns = [*_CONSUMER_KEYS, "next_offset", "pending", "broker_timestamp"]
    return (
        later_blocks_df.select(*columns)
        .unionByName(
            current_block_pending_df.withColumn("pending", F.lit(1)).select(*columns)
        )
        .unionByName(
            committed_df.withColumn("pending", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(*_CONSUMER_KEYS, "next_offset")
        .agg(
            F.sum("pending").alias("pending_messages"),
            F.min("broker_timestamp").alias("oldest_pending_at"),
        )
    )
