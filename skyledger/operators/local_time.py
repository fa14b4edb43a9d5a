"""Aggregations in each city's local time zone, accounting for daylight saving time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import snap_to_zero
from skyledger.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    is_valid_timezone,
    utc_day,
    utc_hour_of_day,
)
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.operators.series import measurements, readings_with_city_and_time


def with_local_time(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add ``local_day`` and ``local_hour`` from the measurement time. Cities without a valid time zone default to UTC."""
    time_zones_df = cities_df.filter(is_valid_timezone(F.col("time_zone"))).select(
        "city", "time_zone"
    )
    local_timestamp = F.from_utc_timestamp(
        "api_timestamp", F.coalesce("time_zone", F.lit("UTC"))
    )
    local_cols = {
        "local_day": utc_day(F.col("clock")),
        "local_hour": utc_hour_of_day(F.col("clock")),
    }
    localized_df = evaluate_once(
        join_lookup(readings_df, time_zones_df, ["city"]), clock=local_timestamp
    )
    return localized_df.withColumns(local_cols).drop("time_zone", "clock")


def _partial_aggregates(*extra_cols: str) -> list[Column]:
    """Build partial aggregates for temperature and ``extra_cols`` that can be merged at a coarser grain."""
    sums = [
        F.sum(F.col(name).cast("double")).alias(f"{name}_sum")
        for name in ("temperature", *extra_cols)
    ]
    counts = [
        F.count(name).alias(f"{name}_count") for name in ("temperature", *extra_cols)
    ]
    extremes = [
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ]
    return [F.count("*").alias("readings"), *sums, *counts, *extremes]


def _merged_mean(col_name: str) -> Column:
    return F.try_divide(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count"))


def _merged_temperature_aggregates() -> list[Column]:
    return [
        _merged_mean("temperature").alias("avg_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def daily_city_summary(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Summarize weather per city and local day, including the time of peak temperature and the most frequent condition."""
    by_condition_df = (
        with_local_time(readings_with_city_and_time(raw_df), cities_df)
        .groupBy("city", "local_day", "weather_main")
        .agg(
            *_partial_aggregates("humidity"),
            F.min(F.struct(-F.col("temperature"), "api_timestamp")).alias("warmest"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    frequency_sort_key = F.when(
        F.col("weather_main").isNotNull(), F.struct(-F.col("readings"), "weather_main")
    )
    return by_condition_df.groupBy("city", "local_day").agg(
        F.sum("readings").alias("readings"),
        *_merged_temperature_aggregates(),
        F.min("warmest")["api_timestamp"].alias("warmest_at"),
        _merged_mean("humidity").alias("avg_humidity"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.min(frequency_sort_key)["weather_main"].alias("main_condition"),
    )


def diurnal_profile(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Aggregate readings by city and local hour of day, including the number of days with data for each hour."""
    localized_df = with_local_time(readings_with_city_and_time(raw_df), cities_df)
    by_day_df = localized_df.groupBy("city", "local_hour", "local_day").agg(
        *_partial_aggregates("humidity", "wind_speed")
    )
    return by_day_df.groupBy("city", "local_hour").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("days"),
        *_merged_temperature_aggregates(),
        _merged_mean("humidity").alias("avg_humidity"),
        _merged_mean("wind_speed").alias("avg_wind_speed"),
    )


def evening_cooling(
    raw_df: DataFrame, cities_df: DataFrame, start_hour: int = 14, end_hour: int = 22
) -> DataFrame:
    """Fit a least-squares temperature slope for each city and local evening with at least three measurements."""
    measured_at = F.col("api_timestamp")
    evening_df = with_local_time(measurements(raw_df), cities_df).filter(
        F.col("local_hour").between(start_hour, end_hour - 1)
    )
    # Measure hours from a nearby midnight, because differences between hours since the epoch would lose precision.
    midnight_micros = F.unix_date("local_day").cast("long") * (DAY * MICROS_PER_SECOND)
    elapsed_hours = (F.unix_micros(measured_at) - midnight_micros) / (
        HOUR * MICROS_PER_SECOND
    )
    slopes_df = evening_df.groupBy("city", "local_day").agg(
        F.count("*").alias("measurements"),
        F.min_by("temperature", measured_at).alias("first_temp"),
        F.max_by("temperature", measured_at).alias("last_temp"),
        snap_to_zero(F.regr_slope("temperature", elapsed_hours)).alias(
            "degrees_per_hour"
        ),
    )
    return slopes_df.filter(F.col("measurements") >= 3)
