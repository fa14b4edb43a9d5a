"""Dashboard panels beyond the five views: current conditions, rank changes, wind categories and regional rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.categories import wind_category
from skyledger.functions.exact import exact_mean
from skyledger.functions.times import DAY, add_seconds, utc_day
from skyledger.operators.series import readings_with_city_and_time
from skyledger.operators.views import city_hour_keys, rank_by_mean, temperature_totals
from skyledger.schemas import RAW_WEATHER_SCHEMA

# A measurement time this far ahead of processing time indicates a faulty clock and could remain the latest for years.
MAX_CLOCK_LEAD_SECONDS = DAY


def current_conditions(raw: DataFrame) -> DataFrame:
    """Return each city's full row with the latest plausible measurement time; ties go to the last processed."""
    is_plausible_time = F.col("api_timestamp") <= add_seconds(
        F.col("processing_timestamp"), MAX_CLOCK_LEAD_SECONDS
    )
    order_cols = ["api_timestamp", "processing_timestamp"]
    tiebreak_cols = [
        name for name in RAW_WEATHER_SCHEMA.names if name not in ("city", *order_cols)
    ]
    latest_record = F.max(F.struct(*order_cols, *tiebreak_cols)).alias("newest")
    latest_per_city = (
        readings_with_city_and_time(raw)
        .filter(is_plausible_time)
        .groupBy("city")
        .agg(latest_record)
    )
    return latest_per_city.select("city", "newest.*").select(*RAW_WEATHER_SCHEMA.names)


def daily_rank_movement(raw: DataFrame) -> DataFrame:
    """Rank cities by mean temperature for each UTC day and compare with the previous day's rank."""
    grouped = readings_with_city_and_time(raw).groupBy(
        utc_day(F.col("api_timestamp")).alias("day"), "city"
    )
    ranked = rank_by_mean(
        grouped.agg(*temperature_totals()).drop("min_temp", "max_temp"), by=["day"]
    )
    previous_day_window = (
        Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return ranked.select(
        "day",
        "city",
        "avg_temp",
        "rank_hottest",
        F.max("rank_hottest").over(previous_day_window).alias("previous_rank"),
    ).withColumn("places_gained", F.col("previous_rank") - F.col("rank_hottest"))


def wind_category_shares(raw: DataFrame) -> DataFrame:
    """Compute the count and percentage of each city's hours per wind category, based on hourly mean speed."""
    wind_readings = readings_with_city_and_time(raw).filter(
        F.col("wind_speed").isNotNull()
    )
    hourly_wind = wind_readings.groupBy(*city_hour_keys()).agg(
        exact_mean("wind_speed").alias("mean"), F.max("wind_speed").alias("peak")
    )
    category_stats = hourly_wind.groupBy(
        "city", wind_category(F.col("mean")).alias("wind_category")
    ).agg(F.count("*").alias("hours"), F.max("peak").alias("max_wind_speed"))
    percentage = (
        F.col("hours") * 100.0 / F.sum("hours").over(Window.partitionBy("city"))
    ).alias("percentage")
    return category_stats.select(
        "city", "wind_category", "hours", percentage, "max_wind_speed"
    )


def region_rollup(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up daily metrics at the 'region', 'country' and 'all' levels. Unmatched cities form null groups.

    Rows are pre-aggregated by city and day before joining the city lookup table. This prevents join
    skew from high-volume cities and avoids a distinct count of cities.
    """
    timestamped = raw.filter(F.col("api_timestamp").isNotNull())
    city_days = timestamped.groupBy(
        utc_day(F.col("api_timestamp")).alias("day"), "city"
    ).agg(
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temp_sum"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.sum("wind_speed").alias("wind_sum"),
        F.count("wind_speed").alias("wind_count"),
    )
    keys = ["day", "country_code", "region"]
    level = F.when(F.grouping("region") == 0, "region").when(
        F.grouping("country_code") == 0, "country"
    )
    metrics = {
        "readings": F.sum("readings"),
        "cities": F.count("city"),
        "avg_temp": F.sum("temp_sum") / F.sum("readings"),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
        "avg_wind_speed": F.try_divide(F.sum("wind_sum"), F.sum("wind_count")),
    }
    return (
        city_days.join(cities.select("city", "country_code", "region"), "city", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("all").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("level", *keys, *metrics)
    )
