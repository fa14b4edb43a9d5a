"""Result tables maintained by Spark's built-in stateful operators.

These queries have no watermark: late rows are never dropped, and state holds one entry per result row indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import add_seconds
from skyledger.operators.messages import (
    REJECT_REASONS,
    get_accepted_messages,
    decode_messages,
    with_processing_timestamp,
)
from skyledger.operators.series import readings_with_city_and_time
from skyledger.operators.summaries import MAX_CLOCK_LEAD_SECONDS
from skyledger.operators.views import (
    city_hour_keys,
    build_leaderboard,
    temperature_aggregates,
    temperature_totals,
)
from skyledger.schemas import (
    DOUBLE,
    LONG,
    OBSERVATION_SCHEMA,
    PARTITION_OFFSET_SCHEMA,
    READING_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.tables import AppendTable, KeyedTable
from skyledger.streaming.runner import (
    Progress,
    advance_state,
    write_changes,
    write_loads,
)
from skyledger.workspace import cached

_TEMPERATURE_STATS_SCHEMA = build_schema(
    readings=LONG, avg_temp=DOUBLE, min_temp=DOUBLE, max_temp=DOUBLE
)

HOURLY_STATS_SCHEMA = build_schema(
    build_schema(city=STRING, hour=TIMESTAMP),
    _TEMPERATURE_STATS_SCHEMA,
    avg_humidity=DOUBLE,
)
LEADERBOARD_SCHEMA = build_schema(
    build_schema(city=STRING),
    _TEMPERATURE_STATS_SCHEMA,
    temp_range=DOUBLE,
    rank_hottest=LONG,
)
REJECT_RATES_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    messages=LONG,
    accepted=LONG,
    **dict.fromkeys(REJECT_REASONS, LONG),
    reject_pct=DOUBLE,
)


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``stream_hourly_trend``."""
    return KeyedTable(spark, path, HOURLY_STATS_SCHEMA, ["city", "hour"])


def stream_hourly_trend(
    messages: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert hourly statistics per city directly from the topic. Late messages update their event-time hour."""
    by_city_hour = get_accepted_messages(decode_messages(messages)).groupBy(
        *city_hour_keys()
    )
    stats_df = by_city_hour.agg(
        F.count("*").alias("readings"),
        *temperature_aggregates(),
        F.avg("humidity").alias("avg_humidity"),
    )
    return write_changes(stats_df, table.upsert, progress)


def readings_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the sink table for ``stream_new_measurements``."""
    return AppendTable(spark, path, READING_SCHEMA)


def stream_new_measurements(
    messages: DataFrame, table: AppendTable, progress: Progress
) -> StreamingQuery:
    """Append the first occurrence of each station reading, dropping duplicates however late they arrive.

    ``dropDuplicates`` would shuffle every copy of a frequently polled reading to one task. Partial aggregation
    combines them before the shuffle. A reading is new if all its occurrences share one batch's processing timestamp.
    """
    readings = with_processing_timestamp(
        readings_with_city_and_time(get_accepted_messages(decode_messages(messages)))
    )
    is_new = F.min("processing_timestamp") == F.max("processing_timestamp")
    deduplicated_df = readings.groupBy(*READING_SCHEMA.names).agg(
        is_new.alias("is_new")
    )
    return write_changes(deduplicated_df.filter("is_new"), table.append, progress)


def conditions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``stream_current_conditions``."""
    return KeyedTable(spark, path, OBSERVATION_SCHEMA, ["city"])


def stream_current_conditions(
    messages: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each city's latest reading within the allowed clock skew, breaking event-time ties by latest arrival."""
    is_within_clock_skew = F.col("api_timestamp") <= add_seconds(
        F.col("broker_timestamp"), MAX_CLOCK_LEAD_SECONDS
    )
    valid_df = readings_with_city_and_time(
        get_accepted_messages(decode_messages(messages))
    ).filter(is_within_clock_skew)
    latest_reading = F.max_by(
        F.struct(*OBSERVATION_SCHEMA.names),
        F.struct("api_timestamp", "broker_timestamp", *PARTITION_OFFSET_SCHEMA.names),
    )
    latest_df = (
        valid_df.groupBy("city").agg(latest_reading.alias("newest")).select("newest.*")
    )
    return write_changes(latest_df, table.upsert, progress)


def leaderboard_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``stream_city_ranking``."""
    return KeyedTable(spark, path, LEADERBOARD_SCHEMA, ["city"])


def stream_city_ranking(
    raw: DataFrame, table: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Overwrite the leaderboard after each micro-batch, using running totals per city."""

    def write_leaderboard(totals_df: DataFrame, load_id: str) -> None:
        with cached(totals_df):
            advance_state(totals_df)
            table.replace(build_leaderboard(totals_df), load_id)

    return write_loads(
        raw.groupBy("city").agg(*temperature_totals()),
        write_leaderboard,
        progress,
        "complete",
    )


def reject_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``stream_reject_rates``."""
    return KeyedTable(spark, path, REJECT_RATES_SCHEMA, ["window_start"])


def stream_reject_rates(
    messages: DataFrame,
    table: KeyedTable,
    progress: Progress,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Count accepted and rejected messages in sliding windows over the broker timestamp."""
    reason = F.col("reason")
    by_window = decode_messages(messages).groupBy(
        F.window("broker_timestamp", length, slide)
    )
    rates_df = by_window.agg(
        F.count("*").alias("messages"),
        F.count_if(reason.isNull()).alias("accepted"),
        *(F.count_if(reason == name).alias(name) for name in REJECT_REASONS),
        (F.count(reason) * 100.0 / F.count("*")).alias("reject_pct"),
    )
    return write_changes(
        rates_df.withColumn("window_start", F.col("window.start")),
        table.upsert,
        progress,
    )
