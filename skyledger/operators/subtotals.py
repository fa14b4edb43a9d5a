"""Partial aggregates by city and hour, used to build four of the five views without rescanning the table.

The sums are exact, so the views match those computed directly from the table, however its rows were partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import EXACT_SUM, exact_sum, mean_from_sum, merge_sums
from skyledger.operators import views
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

HOURLY_PARTIALS_SCHEMA = build_schema(
    build_schema(city=STRING, hour=TIMESTAMP),
    build_schema(readings=LONG, total=EXACT_SUM, min_temp=DOUBLE, max_temp=DOUBLE),
    build_schema(humidity_readings=LONG, humidity_total=DOUBLE),
    build_schema(wind_readings=LONG, wind_total=EXACT_SUM, max_wind=DOUBLE),
)


def aggregate_hourly_partials(raw: DataFrame) -> DataFrame:
    """Aggregate raw rows by city and hour into partials matching ``HOURLY_PARTIALS_SCHEMA``."""
    return raw.groupBy(*views.city_hour_keys()).agg(
        *views.temperature_totals(),
        F.count("humidity").alias("humidity_readings"),
        F.sum(F.col("humidity").cast("double")).alias("humidity_total"),
        F.count("wind_speed").alias("wind_readings"),
        exact_sum(F.col("wind_speed")).alias("wind_total"),
        F.max("wind_speed").alias("max_wind"),
    )


def merge_partials() -> list[Column]:
    """Return aggregate expressions that merge the partials within a group."""
    return [
        *views.merge_temperature_totals(),
        *(
            F.sum(name).alias(name)
            for name in ("humidity_readings", "humidity_total", "wind_readings")
        ),
        merge_sums(F.col("wind_total")).alias("wind_total"),
        F.max("max_wind").alias("max_wind"),
    ]


def aggregate_city_partials(partials: DataFrame) -> DataFrame:
    """Roll up finer-grained partials to one row per city."""
    return partials.groupBy("city").agg(*merge_partials())


def with_means(partials: DataFrame) -> DataFrame:
    """Add the unrounded ``avg_temp``, ``avg_humidity`` and ``avg_wind_speed``."""
    return partials.withColumns(
        {
            "avg_temp": mean_from_sum(F.col("total"), F.col("readings")),
            "avg_humidity": F.try_divide("humidity_total", "humidity_readings"),
            "avg_wind_speed": mean_from_sum(
                F.col("wind_total"), F.col("wind_readings")
            ),
        }
    )


def build_hourly_views(hourly_partials: DataFrame) -> dict[str, DataFrame]:
    """Build the two hourly views, keyed by name, from one row of partials per city and hour."""
    means = with_means(hourly_partials)
    return {
        "hourly_temp_trend": views.sort_series(
            means.select("city", "hour", "avg_temp", "min_temp", "max_temp")
        ),
        "humidity_temp_correlation": views.build_humidity_view(means),
    }


def build_city_views(city_partials: DataFrame) -> dict[str, DataFrame]:
    """Build the ranking and wind views, keyed by name, from one row of partials per city."""
    temperatures = city_partials.select(
        "city", "readings", "total", "min_temp", "max_temp"
    )
    return {
        "city_temperature_ranking": views.build_ranking_view(temperatures),
        "wind_analysis": views.build_wind_view(with_means(city_partials)),
    }
