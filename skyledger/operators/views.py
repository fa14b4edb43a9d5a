"""The five dashboard views over the landing table, and the reports derived directly from them.

All stored rows are included, even duplicate, late or implausible ones, so means are weighted by poll. A
null city or timestamp forms its own group. Ranks and categories are based on the unrounded mean.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.categories import humidity_category, wind_category
from skyledger.functions.exact import (
    decimal_mean_from_sum,
    exact_mean,
    exact_sum,
    mean_from_sum,
    merge_sums,
    round2,
    value_range,
)
from skyledger.functions.times import hour_bucket, timestamp_literal
from skyledger.operators.scaling.joins import join_null_safe
from skyledger.operators.scaling.order_statistics import rank_descending
from skyledger.operators.scaling.reuse import prevent_column_pruning

RAW_VIEW = "raw_weather"
CITY_CONDITION_KEYS = ("city", "weather_main", "weather_description")
RANKING_COLUMNS = ("avg_temp", "min_temp", "max_temp", "temp_range")


def city_hour_keys() -> list[Column]:
    """Return the grouping keys of the hourly views: city and UTC hour of measurement."""
    return [F.col("city"), hour_bucket(F.col("api_timestamp")).alias("hour")]


def temperature_aggregates() -> list[Column]:
    """Return aggregate expressions for the unrounded ``avg_temp``, ``min_temp`` and ``max_temp``."""
    return [
        exact_mean("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ]


def with_group_percentage(
    counts: DataFrame, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``percentage``: the aggregated ``count_col`` as an unrounded percentage of its group's total.

    The totals are joined back, because a window would hold all of a group's rows in one task.
    """
    totals = (
        prevent_column_pruning(counts)
        .groupBy(*by)
        .agg(F.sum(count_col).alias("_total"))
    )
    with_totals = (
        join_null_safe(counts, totals, by)
        if by
        else counts.withColumn("_total", totals.scalar())
    )
    return with_totals.select(
        *counts.columns,
        (F.col(count_col) * 100.0 / F.col("_total")).alias("percentage"),
    )


def sort_series(hourly: DataFrame) -> DataFrame:
    """Order by city and then hour, ascending, nulls first."""
    return hourly.orderBy("city", "hour")


def hourly_temp_trend(raw: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum temperature per city and hour, unrounded and sorted."""
    return sort_series(raw.groupBy(*city_hour_keys()).agg(*temperature_aggregates()))


def count_conditions(df: DataFrame, count_expr: Column | None = None) -> DataFrame:
    """Compute ``occurrence_count`` per city and condition, using ``count_expr`` if given or else the row count."""
    return df.groupBy(*CITY_CONDITION_KEYS).agg(
        (F.count("*") if count_expr is None else count_expr).alias("occurrence_count")
    )


def with_condition_shares(counts: DataFrame) -> DataFrame:
    """Add each condition's rounded ``percentage`` of its city's rows to the output of ``count_conditions``."""
    return with_group_percentage(counts, "occurrence_count", ["city"]).withColumn(
        "percentage", round2(F.col("percentage"))
    )


def weather_condition_summary(raw: DataFrame) -> DataFrame:
    """Return the frequency of each condition per city, as a count and a percentage of the city's rows."""
    return with_condition_shares(count_conditions(raw))


def temperature_totals() -> list[Column]:
    """Return the aggregate expressions required by ``rank_by_mean`` and ``build_leaderboard``."""
    return [
        F.count("temperature").alias("readings"),
        exact_sum(F.col("temperature")).alias("total"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ]


def merge_temperature_totals() -> list[Column]:
    """Return aggregate expressions that merge partial ``temperature_totals`` within a group."""
    return [
        F.sum("readings").alias("readings"),
        merge_sums(F.col("total")).alias("total"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def rank_by_mean(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the unrounded ``avg_temp`` from ``temperature_totals`` and add ``rank_hottest`` within each ``by`` group."""
    total = F.col("total")
    readings = F.col("readings")
    means = totals.withColumns(
        {
            "avg_temp": mean_from_sum(total, readings),
            "_exact": decimal_mean_from_sum(total, readings),
        }
    )
    return rank_descending(
        means.drop("total"), ["avg_temp", "_exact"], "rank_hottest", by
    ).drop("_exact")


def build_leaderboard(totals: DataFrame) -> DataFrame:
    """Rank cities from their ``temperature_totals`` before rounding the ``RANKING_COLUMNS``."""
    rounded = {
        name: round2(F.col(name)) for name in ("avg_temp", "min_temp", "max_temp")
    }
    temp_range = value_range(F.col("max_temp"), F.col("min_temp"))
    return rank_by_mean(totals).withColumns({**rounded, "temp_range": temp_range})


def build_ranking_view(totals: DataFrame) -> DataFrame:
    """Select the ranking view's columns from the output of ``build_leaderboard``."""
    return build_leaderboard(totals).select("city", *RANKING_COLUMNS, "rank_hottest")


def city_temperature_ranking(raw: DataFrame) -> DataFrame:
    """Rank cities from hottest to coldest by mean temperature, with their minimum, maximum and range."""
    return build_ranking_view(raw.groupBy("city").agg(*temperature_totals()))


def build_wind_view(city_stats: DataFrame) -> DataFrame:
    """Build the wind view from each city's unrounded ``avg_wind_speed`` and ``max_wind``."""
    return city_stats.select(
        "city",
        round2(F.col("avg_wind_speed")).alias("avg_wind_speed"),
        round2(F.col("max_wind")).alias("max_wind_speed"),
        wind_category(F.col("avg_wind_speed")).alias("wind_category"),
    )


def wind_analysis(raw: DataFrame) -> DataFrame:
    """Return each city's mean and peak wind speed and category. A city without wind readings is 'Strong Wind'."""
    wind_aggs = exact_mean("wind_speed").alias("avg_wind_speed"), F.max(
        "wind_speed"
    ).alias("max_wind")
    return build_wind_view(raw.groupBy("city").agg(*wind_aggs))


def build_humidity_view(city_hours: DataFrame) -> DataFrame:
    """Build the humidity view from the unrounded ``avg_temp`` and ``avg_humidity`` per city and hour."""
    return city_hours.select(
        "city",
        "hour",
        round2(F.col("avg_temp")).alias("avg_temp"),
        round2(F.col("avg_humidity")).alias("avg_humidity"),
        humidity_category(F.col("avg_humidity")).alias("humidity_category"),
    )


def humidity_temp_correlation(raw: DataFrame) -> DataFrame:
    """Return scatter plot points: mean temperature, mean humidity and humidity category per city and hour.

    An hour without humidity readings is 'Low Humidity'. No correlation coefficient is computed here.
    """
    means = exact_mean("temperature").alias("avg_temp"), F.avg("humidity").alias(
        "avg_humidity"
    )
    return build_humidity_view(raw.groupBy(*city_hour_keys()).agg(*means))


VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "city_temperature_ranking": city_temperature_ranking,
    "hourly_temp_trend": hourly_temp_trend,
    "humidity_temp_correlation": humidity_temp_correlation,
    "weather_condition_summary": weather_condition_summary,
    "wind_analysis": wind_analysis,
}


def register_views(raw: DataFrame) -> None:
    """Register the table and the five views as SQL temp views. The views are not materialized."""
    raw.createOrReplaceTempView(RAW_VIEW)
    for name, build_view in VIEWS.items():
        build_view(raw).createOrReplaceTempView(name)


def refresh_views(spark: SparkSession) -> None:
    """Refresh the registered views to include newly completed loads, like ``REFRESH TABLE raw_weather``."""
    spark.catalog.refreshTable(RAW_VIEW)


# The views are unioned and aggregated once rather than joined, which also keeps the null city in a single row.
_CITY_SCORECARD_SQL = """
SELECT city, avg_temp, rank_hottest, wind_category, hours, humid_hours,
       top.weather_main AS top_main, top.weather_description AS top_description, top.percentage AS top_percentage
FROM (
    SELECT city, max(avg_temp) AS avg_temp, max(rank_hottest) AS rank_hottest, max(wind_category) AS wind_category,
           sum(hours) AS hours, sum(humid_hours) AS humid_hours, min(top) AS top
    FROM (
        SELECT city, avg_temp, rank_hottest, NULL AS wind_category, 0 AS hours, 0 AS humid_hours, NULL AS top
        FROM {city_temperature_ranking}
        UNION ALL
        SELECT city, NULL, NULL, wind_category, 0, 0, NULL FROM {wind_analysis}
        UNION ALL
        SELECT city, NULL, NULL, NULL, count(*), 0, NULL FROM {hourly_temp_trend} GROUP BY city
        UNION ALL
        SELECT city, NULL, NULL, NULL, 0, count_if(humidity_category = 'High Humidity'), NULL
        FROM {humidity_temp_correlation} GROUP BY city
        UNION ALL
        SELECT city, NULL, NULL, NULL, 0, 0,
               min(struct(-occurrence_count AS rarity, weather_main, weather_description, percentage))
        FROM {weather_condition_summary} GROUP BY city
    )
    GROUP BY city
)
"""


def city_scorecard(
    spark: SparkSession, views: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per city with a key metric from each of the five ``views``, by default the registered ones."""
    return spark.sql(
        _CITY_SCORECARD_SQL, **(views or {name: spark.table(name) for name in VIEWS})
    )


def latest_ingested(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the table's most recently ingested rows. The other columns break ties, so the result is deterministic.

    The cutoff is computed from ``ingestion_timestamp`` alone, so full rows are read only near the cutoff.
    """
    ingestion_time = F.col("ingestion_timestamp")
    newest_first = F.desc_nulls_last("ingestion_timestamp")
    latest_timestamps = raw.select(ingestion_time).orderBy(newest_first).limit(limit)
    non_null_count, cutoff_micros = latest_timestamps.agg(
        F.count(ingestion_time), F.unix_micros(F.min(ingestion_time))
    ).first()
    candidates = (
        raw.filter(
            ingestion_time >= F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
        )
        if non_null_count == limit
        else raw
    )
    tiebreak_cols = [name for name in raw.columns if name != "ingestion_timestamp"]
    return candidates.orderBy(newest_first, *tiebreak_cols).limit(limit)


def ranking_for_period(raw: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rank cities by mean temperature measured in ``[start, end)``, including mean wind speed and humidity."""
    in_period = raw.filter(
        (F.col("api_timestamp") >= timestamp_literal(start))
        & (F.col("api_timestamp") < timestamp_literal(end))
    )
    totals = in_period.groupBy("city").agg(
        *temperature_totals(),
        round2(exact_mean("wind_speed")).alias("avg_wind_speed"),
        round2(F.avg("humidity")).alias("avg_humidity"),
    )
    columns = (
        "city",
        "readings",
        *RANKING_COLUMNS,
        "avg_wind_speed",
        "avg_humidity",
        "rank_hottest",
    )
    return build_leaderboard(totals).select(*columns)
