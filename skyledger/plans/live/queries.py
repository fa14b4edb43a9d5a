"""Run the stateful streaming jobs directly on a data directory's tables, in bounded micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import TABLE_SCHEMAS, table_path
from skyledger.sources.file_streams import stream_files
from skyledger.streaming.live_jobs import LIVE_JOBS
from skyledger.streaming.runner import Progress
from skyledger.workspace import new_scratch_path


def _run_to_completion(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    job = LIVE_JOBS[job_name]
    root = new_scratch_path(spark, job_name)
    streams = [
        stream_files(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
        for table in job.inputs
    ]
    return job.run(
        streams, f"{root}/output", Progress(f"{root}/progress", drain=True)
    ).read()


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates per city directly from the topic."""
    return _run_to_completion(spark, data_dir, "hourly-trend")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each city's hourly windows once they are finalized."""
    return _run_to_completion(spark, data_dir, "closed-hours")


def stream_new_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated station readings from the topic."""
    return _run_to_completion(spark, data_dir, "new-measurements")


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per city from the topic."""
    return _run_to_completion(spark, data_dir, "current-conditions")


def stream_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking of the hottest cities as rows are ingested."""
    return _run_to_completion(spark, data_dir, "city-ranking")


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message rejection rates by reason over a one-hour sliding window."""
    return _run_to_completion(spark, data_dir, "reject-rates")


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the messages that raised or cleared a city's wind alert."""
    return _run_to_completion(spark, data_dir, "wind-alerts")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's feed into periods of continuous activity."""
    return _run_to_completion(spark, data_dir, "feed-sessions")


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether and when each successful poll was delivered to the topic."""
    return _run_to_completion(spark, data_dir, "delivery-check")


def stream_rollup_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city scorecard from five views over incremental rollups instead of the landing table."""
    return _run_to_completion(spark, data_dir, "rollups")
