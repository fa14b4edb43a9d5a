"""Dashboard queries over a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import estimates, scatter, series, summaries, views
from skyledger.sources.dataset import read_table

PERIOD_START = datetime(2025, 10, 24, 14, tzinfo=UTC)
PERIOD_END = datetime(2025, 10, 24, 22, tzinfo=UTC)


def hourly_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly temperature series."""
    return views.hourly_temp_trend(read_table(spark, data_dir, "raw_weather"))


def weather_condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each weather condition per city."""
    return views.weather_condition_summary(read_table(spark, data_dir, "raw_weather"))


def city_temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities from hottest to coldest."""
    return views.city_temperature_ranking(read_table(spark, data_dir, "raw_weather"))


def wind_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean and peak wind speed and its wind category."""
    return views.wind_analysis(read_table(spark, data_dir, "raw_weather"))


def humidity_temp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the humidity and temperature scatter plot."""
    return views.humidity_temp_correlation(read_table(spark, data_dir, "raw_weather"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five SQL views and build a per-city scorecard from them."""
    views.register_views(read_table(spark, data_dir, "raw_weather"))
    return views.city_scorecard(spark)


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested rows, to verify that loading works."""
    return views.latest_ingested(read_table(spark, data_dir, "raw_weather"))


def ranking_for_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the city ranking for the given period, with mean wind speed and humidity."""
    return views.ranking_for_period(
        read_table(spark, data_dir, "raw_weather"), start, end
    )


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city."""
    return summaries.current_conditions(read_table(spark, data_dir, "raw_weather"))


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily city ranking with day-over-day rank changes."""
    return summaries.daily_rank_movement(read_table(spark, data_dir, "raw_weather"))


def wind_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each city's hours in each wind category."""
    return summaries.wind_category_shares(read_table(spark, data_dir, "raw_weather"))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics by region, by country and overall."""
    return summaries.region_rollup(
        read_table(spark, data_dir, "raw_weather"),
        read_table(spark, data_dir, "cities"),
    )


def humidity_temp_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's correlation and regression line of humidity against temperature."""
    return scatter.humidity_temp_coefficient(read_table(spark, data_dir, "raw_weather"))


def temp_humidity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter plot points into a density grid."""
    return scatter.temp_humidity_grid(read_table(spark, data_dir, "raw_weather"))


def scatter_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of the scatter plot points, stratified by humidity category."""
    return scatter.scatter_sample(read_table(spark, data_dir, "raw_weather"), seed=seed)


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperature series while preserving its extremes."""
    return series.trend_chart_points(read_table(spark, data_dir, "raw_weather"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's approximate lower, median and upper temperature quantiles."""
    return estimates.approx_temperature_quantiles(
        read_table(spark, data_dir, "raw_weather")
    )
