"""The two base time series used by most analyses, and the order-dependent operators built on them.

A *measurement* is one row per city and measurement time, deduplicated across polls. An *hourly mean*
averages all polls for one city and UTC hour. Both exclude rows with a null city or measurement time.

A city has at most one hourly mean per clock hour, so a per-city window over hours stays small regardless of
raw row count. Measurements have no such bound, so they are only sorted within range partitions (slices).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exact import exact_mean, snap_to_zero
from skyledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    epoch_hour,
    floor_time,
)
from skyledger.operators.scaling.partitioning import with_range_slices
from skyledger.operators.views import city_hour_keys


def readings_with_city_and_time(raw: DataFrame) -> DataFrame:
    """Return the rows with a non-null city and measurement time."""
    return raw.filter(F.col("city").isNotNull() & F.col("api_timestamp").isNotNull())


def measurements(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate polls to one row per measurement, with the maximum ``temperature`` and any ``extra_aggs``."""
    grouped = readings_with_city_and_time(raw).groupBy("city", "api_timestamp")
    return grouped.agg(F.max("temperature").alias("temperature"), *extra_aggs)


def hourly_means(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per city and ``hour`` with the unrounded ``avg_temp`` and any ``extra_aggs``."""
    return (
        readings_with_city_and_time(raw)
        .groupBy(*city_hour_keys())
        .agg(exact_mean("temperature").alias("avg_temp"), *extra_aggs)
    )


def hourly_temp_change(raw: DataFrame) -> DataFrame:
    """Return each hourly mean with its 1-hour and 24-hour changes and a moving average over 24 clock hours."""
    city_window = Window.partitionBy("city").orderBy("_clock")
    trailing_24h = city_window.rangeBetween(-23, 0)

    def temp_change(hours: int) -> Column:
        return snap_to_zero(
            F.col("avg_temp")
            - F.max("avg_temp").over(city_window.rangeBetween(-hours, -hours))
        )

    return (
        hourly_means(raw)
        .withColumn("_clock", epoch_hour(F.col("hour")))
        .select(
            "city",
            "hour",
            "avg_temp",
            temp_change(1).alias("change_1h"),
            temp_change(24).alias("change_24h"),
            F.avg("avg_temp").over(trailing_24h).alias("moving_24h"),
            F.count("*").over(trailing_24h).alias("hours_in_window"),
        )
    )


def hourly_gap_fill(raw: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_hours`` in the hourly means, flagging new rows as ``filled``."""
    city_window = Window.partitionBy("city").orderBy("hour")
    hours_to_next = epoch_hour(F.lead("hour").over(city_window)) - epoch_hour(
        F.col("hour")
    )
    segments = hourly_means(raw).withColumns(
        {
            "steps": F.when(
                hours_to_next <= max_gap_hours + 1, hours_to_next
            ).otherwise(1),
            "rise": F.lead("avg_temp").over(city_window) - F.col("avg_temp"),
        }
    )
    step = F.col("step")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1))
    ).select(
        "city",
        add_seconds(F.col("hour"), step * HOUR).alias("hour"),
        (
            F.col("avg_temp")
            + F.when(step > 0, F.col("rise") * step / F.col("steps")).otherwise(0)
        ).alias("avg_temp"),
        (step > 0).alias("filled"),
    )


def trend_chart_points(raw: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Downsample each city's series to the first, last, coldest and warmest measurement per time bucket."""
    event_time = F.col("api_timestamp")
    temperature = F.col("temperature")
    point = F.struct(event_time, temperature)
    selected_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(temperature, event_time)),
        F.min_by(point, F.struct(-temperature, event_time)),
    )
    buckets = measurements(raw).groupBy(
        "city", floor_time(event_time, bucket_hours * HOUR).alias("bucket_start")
    )
    return buckets.agg(F.array_distinct(selected_points).alias("kept")).select(
        "city", "bucket_start", F.inline("kept")
    )


def time_weighted_temperature(
    raw: DataFrame, max_hold_seconds: int = HOUR
) -> DataFrame:
    """Compute each city's poll-weighted, measurement-weighted and time-weighted mean temperature.

    A measurement's time weight is the duration until the next one, capped at ``max_hold_seconds``; the last gets zero.
    """

    def capped_duration(start: Column, end: Column) -> Column:
        micros = F.coalesce(F.unix_micros(end) - F.unix_micros(start), F.lit(0))
        return F.least(micros, F.lit(max_hold_seconds * MICROS_PER_SECOND))

    event_time = F.col("api_timestamp")
    measurement_stats = measurements(
        raw, F.count("*").alias("polls"), F.sum("temperature").alias("poll_sum")
    )
    slice_stats = (
        with_range_slices(measurement_stats, "city", "api_timestamp")
        .withColumn(
            "held",
            capped_duration(
                event_time,
                F.lead(event_time).over(
                    Window.partitionBy("city", "slice").orderBy(event_time)
                ),
            ),
        )
        .groupBy("city", "slice")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("poll_sum").alias("poll_sum"),
            F.count("*").alias("measurements"),
            F.sum("temperature").alias("measurement_sum"),
            F.sum("held").alias("held"),
            F.sum(F.col("held") * F.col("temperature")).alias("held_sum"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.max_by("temperature", event_time).alias("last_temp"),
        )
    )
    # The last measurement of a slice is weighted by the time until the first measurement of the next slice.
    boundary_micros = capped_duration(
        F.col("last_at"),
        F.lead("first_at").over(Window.partitionBy("city").orderBy("slice")),
    )
    covered_micros = F.sum(F.col("held") + F.col("bridge"))
    return (
        slice_stats.withColumn("bridge", boundary_micros)
        .groupBy("city")
        .agg(
            F.sum("polls").alias("polls"),
            (F.sum("poll_sum") / F.sum("polls")).alias("poll_mean"),
            F.sum("measurements").alias("measurements"),
            (F.sum("measurement_sum") / F.sum("measurements")).alias(
                "measurement_mean"
            ),
            (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
            F.try_divide(
                F.sum(F.col("held_sum") + F.col("bridge") * F.col("last_temp")),
                covered_micros,
            ).alias("time_mean"),
        )
    )
