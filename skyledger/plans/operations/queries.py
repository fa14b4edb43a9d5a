"""Monitoring and data-quality queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    curation,
    estimates,
    monitoring,
    offsets,
    quality,
    reconciliation,
    timeliness,
)
from skyledger.operators.messages import get_accepted_messages, decode_messages
from skyledger.sources.dataset import read_table_parallel, read_table
from skyledger.workspace import new_scratch_path, write_table

AUDIT_DAY = date(2025, 10, 26)


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the poll success rate and failure types per city."""
    return monitoring.poll_health(read_table_parallel(spark, data_dir, "api_responses"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive poll failures per city."""
    return monitoring.poll_outages(
        read_table_parallel(spark, data_dir, "api_responses")
    )


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly request volume with the API's rate limit."""
    return monitoring.api_quota_usage(read_table(spark, data_dir, "api_responses"))


def feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's fetches at every pipeline stage, from the API to the landing table."""
    responses_df = read_table_parallel(spark, data_dir, "api_responses")
    messages_df = read_table_parallel(spark, data_dir, "topic_messages")
    return monitoring.feed_funnel(
        responses_df, messages_df, read_table(spark, data_dir, "raw_weather")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types that producers send or omit, and when each was first seen."""
    return monitoring.schema_drift_report(
        read_table_parallel(spark, data_dir, "topic_messages")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement-to-fetch and fetch-to-validation latency per city."""
    return monitoring.ingest_latency(read_table(spark, data_dir, "raw_weather"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog that each consumer group would have to load after a restart."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    commits_df = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_backlog(messages_df, commits_df)


def topic_table_reconciliation(
    spark: SparkSession, data_dir: str, day: date = AUDIT_DAY
) -> DataFrame:
    """Find the observations on ``day`` that were lost or duplicated between the topic and the table."""
    accepted_df = get_accepted_messages(
        decode_messages(read_table_parallel(spark, data_dir, "topic_messages"))
    )
    return reconciliation.topic_table_reconciliation(
        accepted_df, read_table(spark, data_dir, "raw_weather"), day
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data-quality issues in the landing table by day."""
    return quality.raw_quality_profile(read_table(spark, data_dir, "raw_weather"))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city as fresh, stale, silent or unlisted."""
    return quality.city_freshness(
        read_table(spark, data_dir, "raw_weather"),
        read_table(spark, data_dir, "cities"),
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes and values reported in the wrong unit."""
    return quality.temperature_outliers(read_table(spark, data_dir, "raw_weather"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that reported a constant temperature for hours."""
    return quality.stuck_sensor_runs(read_table(spark, data_dir, "raw_weather"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's tail latency, hourly and overall."""
    return estimates.approx_latency_quantiles(
        read_table(spark, data_dir, "raw_weather")
    )


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct measurement and city counts."""
    sketches_df = estimates.daily_sketches(read_table(spark, data_dir, "raw_weather"))
    return estimates.distinct_by_day(
        write_table(sketches_df, new_scratch_path(spark, "daily-sketches"))
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew and offset gaps across the topic's partitions."""
    return offsets.partition_balance(read_table(spark, data_dir, "topic_messages"))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the commits that rewound a consumer's offset, which causes duplicate rows."""
    return offsets.commit_rewinds(read_table(spark, data_dir, "offset_commits"))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag by hour."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    commits_df = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_lag_history(messages_df, commits_df)


def poll_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's polling frequency with its station's measurement frequency."""
    return timeliness.poll_cadence(read_table(spark, data_dir, "raw_weather"))


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late data hourly windows would drop at each candidate watermark delay."""
    return timeliness.late_data_impact(read_table(spark, data_dir, "raw_weather"))


def resolve_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each polled city name to its canonical name in the cities table."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    cities_df = read_table(spark, data_dir, "cities")
    return curation.resolve_city_names(raw_df, cities_df)
