"""Approximate quantiles and distinct counts with bounded error, using mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import hour_bucket, seconds_between, utc_day
from skyledger.operators.series import readings_with_city_and_time

# 2 ** 14 registers give an 8 kB HyperLogLog sketch with a 0.8% standard error.
_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.07% at 99% confidence and uses at most 100 kB.
_KLL_SIZE = 4_096


def approx_temperature_quantiles(
    raw_df: DataFrame, rank_error: float = 0.0025
) -> DataFrame:
    """Estimate p05, p50 and p95 temperature per city. Each is an actual reading within ``rank_error`` of the true rank."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "temperature", list(quantiles.values()), round(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return raw_df.groupBy("city").agg(F.count("*").alias("readings"), *quantile_cols)


def approx_latency_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate measurement-to-validation latency quantiles per processing hour, plus an overall row with a null hour.

    The overall row merges the hourly sketches, so no single task has to collect a sketch from every other task.
    """
    latency = seconds_between(F.col("api_timestamp"), F.col("processing_timestamp"))
    by_hour = raw_df.filter(latency.isNotNull()).groupBy(
        hour_bucket(F.col("processing_timestamp")).alias("hour")
    )
    hourly_df = by_hour.agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double(latency, _KLL_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _KLL_SIZE)
    quantile_cols = [
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(quantile)).alias(name)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items()
    ]
    return hourly_df.rollup("hour").agg(
        F.sum("readings").alias("readings"), *quantile_cols
    )


def daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the poll count and HyperLogLog sketches of measurements and cities for each processing day."""
    by_day = readings_with_city_and_time(raw_df).groupBy(
        utc_day(F.col("processing_timestamp")).alias("day")
    )
    return by_day.agg(
        F.count("*").alias("polls"),
        F.hll_sketch_agg(F.xxhash64("city", "api_timestamp"), _SKETCH_BITS).alias(
            "measurement_sketch"
        ),
        F.hll_sketch_agg(F.xxhash64("city"), _SKETCH_BITS).alias("city_sketch"),
    )


def distinct_by_day(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily distinct measurements and cities, and cumulative distinct measurements, from ``daily_sketches``."""
    # This unpartitioned window runs in a single task, which is safe because there is only one row per day.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sketches_df.select(
        "day",
        "polls",
        F.hll_sketch_estimate("measurement_sketch").alias("measurements"),
        F.hll_sketch_estimate("city_sketch").alias("cities"),
        F.hll_sketch_estimate(
            F.hll_union_agg("measurement_sketch").over(cumulative_window)
        ).alias("measurements_to_date"),
    )


def distinct_between(
    sketches_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge ``daily_sketches`` over an inclusive date range into one row of total polls and estimated distinct counts."""
    return sketches_df.filter(F.col("day").between(first_day, last_day)).agg(
        F.coalesce(F.sum("polls"), F.lit(0)).alias("polls"),
        F.hll_sketch_estimate(F.hll_union_agg("measurement_sketch")).alias(
            "measurements"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("city_sketch")).alias("cities"),
    )
