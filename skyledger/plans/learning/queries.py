"""Train and evaluate models on a data directory. Each model is saved with its metrics to a new directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    climate_clusters,
    condition_classifier,
    humidity_imputation,
    rain_forecast,
    sensor_faults,
    temperature_forecast,
)
from skyledger.sources.dataset import read_table
from skyledger.workspace import new_scratch_path

TEST_FROM = datetime(2025, 10, 26, tzinfo=UTC)


def forecast_temperature(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Forecast the temperature three hours ahead for the test period."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    return temperature_forecast.forecast_temperature(
        raw_df, test_from, new_scratch_path(spark, "temperature-model")
    )


def forecast_rain(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the probability of precipitation for each hour of the test period."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    return rain_forecast.forecast_rain(
        raw_df, test_from, new_scratch_path(spark, "rain-model")
    )


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing, out-of-range and held-out humidity values."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    return humidity_imputation.impute_humidity(
        raw_df, new_scratch_path(spark, "humidity-model")
    )


def classify_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for missing and held-out weather conditions."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    return condition_classifier.classify_condition(
        raw_df, new_scratch_path(spark, "condition-model")
    )


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five climate clusters."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    return climate_clusters.cluster_cities_by_climate(
        raw_df, new_scratch_path(spark, "climate-model")
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct reading by the likelihood of a sensor fault."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    cities_df = read_table(spark, data_dir, "cities")
    return sensor_faults.score_sensor_faults(
        raw_df, cities_df, new_scratch_path(spark, "station-model")
    )
