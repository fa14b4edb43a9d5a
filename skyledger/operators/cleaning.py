"""Deduplicate stored observations and correct their timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, add_seconds, seconds_between
from skyledger.operators.series import readings_with_city_and_time

# No time zone is further ahead of UTC than this.
_MAX_UTC_OFFSET_HOURS = 14


def deduplicate_measurements(raw: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per measurement, with the values of its most recently processed poll and any ``extra_aggs``."""
    value_columns = [
        "temperature",
        "humidity",
        "weather_main",
        "weather_description",
        "wind_speed",
    ]
    deduped = (
        readings_with_city_and_time(raw)
        .groupBy("city", "api_timestamp")
        .agg(
            F.max(F.struct("processing_timestamp", *value_columns)).alias("latest"),
            F.count("*").alias("polls"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            (F.min("temperature") != F.max("temperature")).alias("revised"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    latest_columns = [f"latest.{name}" for name in value_columns]
    return deduped.select(
        "city",
        "api_timestamp",
        *latest_columns,
        "polls",
        "first_ingested",
        "revised",
        *extra_aggs,
    )


def clock_shift_hours(received_column: str) -> Column:
    """Infer the poller's UTC offset in hours from the true receipt time in ``received_column``.

    A fetch cannot happen after its receipt, so a lead of roughly whole hours means local time was read as UTC.
    Pollers behind UTC are indistinguishable from delayed ones and get an offset of zero.
    """
    lead_hours = (
        seconds_between(F.col(received_column), F.col("ingestion_timestamp")) / HOUR
    )
    return F.when(
        lead_hours.between(0.5, _MAX_UTC_OFFSET_HOURS),
        F.floor(lead_hours + 0.5).cast("int"),
    ).otherwise(0)


def repair_clock_shift(raw: DataFrame) -> DataFrame:
    """Shift timestamps written in the poller's local time back to UTC, and record the offset as ``shift_hours``."""
    utc_timestamps = {
        name: add_seconds(F.col(name), -F.col("shift_hours") * HOUR)
        for name in ("api_timestamp", "ingestion_timestamp")
    }
    return raw.withColumn(
        "shift_hours", clock_shift_hours("processing_timestamp")
    ).withColumns(utc_timestamps)
