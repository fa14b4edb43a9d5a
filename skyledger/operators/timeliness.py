"""Metrics for tuning two feed settings: the polling interval and the allowed lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, MINUTE, hour_bucket, seconds_between
from skyledger.operators.scaling.order_statistics import exact_percentiles
from skyledger.operators.scaling.runs import find_gaps
from skyledger.operators.series import readings_with_city_and_time
from skyledger.operators.views import city_hour_keys

WAITS_IN_MINUTES = (0, 5, 15, 60, 120, 360, 1_440, 2_880)


def poll_cadence(raw: DataFrame) -> DataFrame:
    """Compare each city's polling interval with its station's update interval.

    ``poll_seconds`` and ``update_seconds`` are the median gaps between distinct ingestion times and between
    distinct measurement times. A ``polls_per_update`` well above one means API quota is spent on duplicates.
    Metrics are null for a timestamp column with only one distinct value; if that holds for both, the city is omitted.
    """
    timestamps = raw.unpivot(
        "city", ["ingestion_timestamp", "api_timestamp"], "clock", "at"
    ).dropna()
    gaps = find_gaps(timestamps, ["city", "clock"], "at")
    gap_stats = exact_percentiles(
        gaps, ["city", "clock"], "seconds", {"median": 0.5, "longest": 1.0}
    )

    def pivot_metric(time_col: str, metric: str) -> Column:
        return F.max(F.when(F.col("clock") == time_col, F.col(metric)))

    poll_interval = pivot_metric("ingestion_timestamp", "median")
    update_interval = pivot_metric("api_timestamp", "median")
    return gap_stats.groupBy("city").agg(
        poll_interval.alias("poll_seconds"),
        pivot_metric("ingestion_timestamp", "longest").alias("longest_pause_seconds"),
        update_interval.alias("update_seconds"),
        (update_interval / poll_interval).alias("polls_per_update"),
    )


def late_data_impact(
    raw: DataFrame, waits_in_minutes: Sequence[int] = WAITS_IN_MINUTES
) -> DataFrame:
    """Measure the impact of finalizing each hour a fixed time after it ends, with one row per allowed lateness.

    ``late_rows`` counts rows processed after the cutoff. ``hours_lost`` counts city-hours with only late rows, and
    ``hours_changed`` those with some. The errors show how dropping late rows shifts the latter's mean temperature.
    """
    lateness_seconds = (
        seconds_between(
            hour_bucket(F.col("api_timestamp")), F.col("processing_timestamp")
        )
        - HOUR
    )

    def aggregate_impact(wait_minutes: int) -> Column:
        is_late = lateness_seconds > wait_minutes * MINUTE
        error = F.abs(
            F.avg(F.when(~is_late, F.col("temperature"))) - F.avg("temperature")
        )
        return F.struct(
            F.lit(wait_minutes).alias("wait_minutes"),
            F.count_if(is_late).alias("late"),
            error.alias("error"),
        )

    grouped = readings_with_city_and_time(raw).groupBy(*city_hour_keys())
    hourly_impact = grouped.agg(
        F.count("*").alias("readings"),
        F.array(*map(aggregate_impact, waits_in_minutes)).alias("outcomes"),
    )
    error_if_changed = F.when(F.col("late") > 0, F.col("error"))
    return (
        hourly_impact.select("readings", F.inline("outcomes"))
        .groupBy("wait_minutes")
        .agg(
            F.sum("late").alias("late_rows"),
            (F.sum("late") * 100.0 / F.sum("readings")).alias("late_pct"),
            F.count_if(F.col("late") == F.col("readings")).alias("hours_lost"),
            F.count(error_if_changed).alias("hours_changed"),
            F.avg(error_if_changed).alias("mean_abs_error"),
            F.max(error_if_changed).alias("max_abs_error"),
        )
    )
