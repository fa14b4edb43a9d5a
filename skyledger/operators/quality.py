"""Data quality checks for landing table issues that the loader's basic validation doesn't catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, seconds_between, utc_day
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.order_statistics import exact_percentiles
from skyledger.operators.scaling.runs import find_runs
from skyledger.operators.series import measurements
from skyledger.schemas import RAW_WEATHER_SCHEMA
from skyledger.workspace import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745
_MIN_MAD = 1e-9


def raw_quality_profile(raw_df: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check per processing day. A row can fail multiple checks."""
    failure_conditions = {
        "no_city": F.col("city").isNull() | (F.col("city") == ""),
        "no_humidity": F.col("humidity").isNull(),
        "no_wind": F.col("wind_speed").isNull(),
        "no_condition": F.col("weather_main").isNull(),
        "no_time": F.col("api_timestamp").isNull(),
        "bad_humidity": ~F.col("humidity").between(0, 100),
        "negative_wind": F.col("wind_speed") < 0,
        "future_time": F.col("api_timestamp") > F.col("processing_timestamp"),
    }
    row_count = F.col("copies")
    distinct_df = raw_df.groupBy(*RAW_WEATHER_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    return distinct_df.groupBy(utc_day(F.col("processing_timestamp")).alias("day")).agg(
        F.sum(row_count).alias("readings"),
        *(
            F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.sum(row_count - 1).alias("repeated_rows"),
    )


def _city_key() -> Column:
    return F.lower(F.trim("city")).alias("city_key")


def city_freshness(
    raw_df: DataFrame, cities_df: DataFrame, stale_after_seconds: int = HOUR
) -> DataFrame:
    """Reconcile the city list with the landing table, ignoring case and leading or trailing spaces.

    A city is 'unlisted' if missing from the list, 'silent' if missing from the table, 'stale' if its latest
    row is more than ``stale_after_seconds`` older than the table's latest row, and 'fresh' otherwise.
    """
    city_stats_df = materialize(
        raw_df.groupBy("city").agg(
            F.count("*").alias("readings"),
            F.max("processing_timestamp").alias("last_processed"),
        )
    )
    listed_df = cities_df.select("city", F.lit(True).alias("listed"))
    reconciled_df = (
        city_stats_df.unionByName(listed_df, allowMissingColumns=True)
        .filter(F.col("city").isNotNull())
        .groupBy(_city_key())
        .agg(
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            F.count("readings").alias("spellings"),
            F.max("last_processed").alias("last_processed"),
            F.max("listed").alias("listed"),
        )
    )
    age_seconds = seconds_between(
        F.col("last_processed"), city_stats_df.agg(F.max("last_processed")).scalar()
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("readings") == 0, "silent")
        .when(age_seconds > stale_after_seconds, "stale")
        .otherwise("fresh")
    )
    return reconciled_df.withColumn("status", status).drop("listed")


def temperature_outliers(raw_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return rows whose absolute modified z-score (Iglewicz and Hoaglin, 1993) within their city exceeds ``threshold``.

    The median and median absolute deviation are exact. Both come from one frequency table of temperatures
    per city, so the input is scanned twice: once to count and once to flag outliers.
    """
    readings_df = raw_df.filter(F.col("city").isNotNull()).select(
        "city", "api_timestamp", "temperature"
    )
    counts_df = materialize(readings_df.groupBy("city", "temperature").count())
    medians_df = materialize(
        exact_percentiles(
            counts_df,
            ["city"],
            "temperature",
            {"median_temp": 0.5},
            occurrences="count",
        )
    )
    abs_deviation = F.abs(F.col("temperature") - F.col("median_temp"))
    deviations_df = join_lookup(counts_df, medians_df, ["city"], "inner").withColumn(
        "distance", abs_deviation
    )
    mad_df = exact_percentiles(
        deviations_df,
        ["city", "median_temp"],
        "distance",
        {"mad": 0.5},
        occurrences="count",
    )
    nonzero_mad_df = materialize(mad_df.filter(F.col("mad") >= _MIN_MAD))
    z_score = (
        MAD_PER_SIGMA * (F.col("temperature") - F.col("median_temp")) / F.col("mad")
    )
    return (
        join_lookup(readings_df, nonzero_mad_df, ["city"], "inner")
        .withColumn("score", z_score)
        .filter(F.abs("score") > threshold)
    )


def stuck_sensor_runs(
    raw_df: DataFrame, min_measurements: int = 3, min_hours: int = 3
) -> DataFrame:
    """Find runs of identical temperatures per city that span at least ``min_measurements`` and ``min_hours``."""
    duration_seconds = seconds_between(F.col("api_timestamp"), F.col("ended_at"))
    is_stuck = (F.col("length") >= min_measurements) & (
        duration_seconds >= min_hours * HOUR
    )
    return find_runs(
        measurements(raw_df), ["city"], "api_timestamp", "temperature", keep=is_stuck
    ).select(
        "city",
        F.col("api_timestamp").alias("started_at"),
        "ended_at",
        "temperature",
        F.col("length").alias("measurements"),
    )
