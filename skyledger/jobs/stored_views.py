"""Register the five views in the catalog, for dashboards that run in a separate session.

The catalog stores views as SQL text, so the definitions in ``operators.views`` are duplicated here in SQL.
"""

from pyspark.sql import SparkSession

from skyledger.functions.categories import HUMIDITY_CATEGORY_SQL, WIND_CATEGORY_SQL
from skyledger.operators.scaling.order_statistics import BUCKETS_PER_LOG_UNIT
from skyledger.operators.scaling.reuse import PREVENT_PRUNING_SQL

_HOUR_SQL = "timestamp_seconds(unix_seconds(api_timestamp) - pmod(unix_seconds(api_timestamp), 3600)) AS hour"


def store_views(spark: SparkSession, table: str) -> None:
    """Create or replace the views in the database that contains ``table``.

    The views are not materialized and don't depend on the session time zone. A session that has read them sees new
    loads after ``REFRESH TABLE``. A query over all five scans the table three times: by hour, by city and by condition.
    """
    table_info = spark.catalog.getTable(table)
    database = ".".join(
        map(_quote_identifier, [table_info.catalog, *table_info.namespace])
    )
    for name, query in _build_view_queries(
        f"{database}.{_quote_identifier(table_info.name)}"
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _decimal_cast_sql(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(34, 18))"


def _exact_mean_sql(column: str) -> str:
    """Build SQL for an exact mean. Values are summed as whole hundredths, with a decimal fallback for the few that don't fit."""
    hundredths = f"rint({column} * 100)"
    needs_decimal = f"(abs({column}) >= 1e6 OR {hundredths} / 100 != {column})"
    scaled_sum = f"sum(if({needs_decimal}, 0, {hundredths}))"
    decimal_sum = _decimal_cast_sql(
        f"try_sum(if({needs_decimal}, {_decimal_cast_sql(column)}, NULL))"
    )
    exact_mean = f"double(try_cast({_decimal_cast_sql(f'{scaled_sum} / 100')} + {decimal_sum} AS DECIMAL(38, 22)) / count({column}))"
    # This sum is null only if no value needs the decimal fallback.
    residual_sum = f"sum(if({needs_decimal}, {column} - coalesce(double({_decimal_cast_sql(column)}), 0), NULL))"
    return f"""CASE
        WHEN {residual_sum} IS NULL THEN try_divide({scaled_sum}, count({column}) * 100D)
        ELSE coalesce({exact_mean} + {residual_sum} / count({column}), sum({column}) / count({column}))
    END"""


def _build_view_queries(table: str) -> dict[str, str]:
    temp_aggs = f"{_exact_mean_sql('temperature')} AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp"
    temp_range = f"coalesce(double(round({_decimal_cast_sql('max_temp')} - {_decimal_cast_sql('min_temp')}, 2)), max_temp - min_temp)"

    def build_shared_aggregate(columns: str) -> str:
        """Build an aggregate subquery whose single scan and shuffle are reused by all views and branches of a query."""
        return f"(SELECT * FROM (SELECT {columns} FROM {table} GROUP BY ALL) WHERE {PREVENT_PRUNING_SQL})"

    by_hour = build_shared_aggregate(
        f"city, {_HOUR_SQL}, {temp_aggs}, avg(humidity) AS mean"
    )
    by_city = build_shared_aggregate(
        f"city, {temp_aggs}, {_exact_mean_sql('wind_speed')} AS mean, max(wind_speed) AS peak"
    )
    return {
        "hourly_temp_trend": f"SELECT city, hour, avg_temp, min_temp, max_temp FROM {by_hour} ORDER BY city, hour",
        "weather_condition_summary": f"""
            WITH counted AS (
                SELECT city, weather_main, weather_description, count(*) AS occurrence_count FROM {table} GROUP BY ALL
            )
            SELECT counted.*, round(occurrence_count * 100D / total, 2) AS percentage
            FROM counted JOIN (SELECT city, sum(occurrence_count) AS total FROM counted GROUP BY city) AS totals
            ON counted.city <=> totals.city""",
        # Rank cities within temperature buckets to avoid a global sort in a single task.
        "city_temperature_ranking": f"""
            WITH cities AS (
                SELECT *, floor(signum(avg_temp) * log1p(abs(avg_temp)) * {BUCKETS_PER_LOG_UNIT}) AS band
                FROM {by_city}
            ), bands AS (
                SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS above FROM cities GROUP BY band
            )
            SELECT city, round(avg_temp, 2) AS avg_temp, round(min_temp, 2) AS min_temp, round(max_temp, 2) AS max_temp,
                   {temp_range} AS temp_range,
                   above + rank() OVER (PARTITION BY cities.band ORDER BY cities.avg_temp DESC) AS rank_hottest
            FROM cities JOIN bands ON cities.band <=> bands.band""",
        "wind_analysis": f"""
            SELECT city, round(mean, 2) AS avg_wind_speed, round(peak, 2) AS max_wind_speed,
                   {WIND_CATEGORY_SQL} AS wind_category
            FROM {by_city}""",
        "humidity_temp_correlation": f"""
            SELECT city, hour, round(avg_temp, 2) AS avg_temp, round(mean, 2) AS avg_humidity,
                   {HUMIDITY_CATEGORY_SQL} AS humidity_category
            FROM {by_hour}""",
    }
