"""Time-series and regional analyses over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    conditions,
    coverage,
    daily_cycle,
    exposure,
    local_time,
    regions,
    series,
    smoothing,
)
from skyledger.sources.dataset import read_table


def _read_raw_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_weather"), read_table(
        spark, data_dir, "cities"
    )


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's weather by local calendar day."""
    return local_time.daily_city_summary(*_read_raw_and_cities(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's diurnal profile by local hour."""
    return local_time.diurnal_profile(*_read_raw_and_cities(spark, data_dir))


def evening_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's cooling rate between 14:00 and 22:00 local time."""
    return local_time.evening_cooling(*_read_raw_and_cities(spark, data_dir))


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's poll-weighted, measurement-weighted and time-weighted mean temperature."""
    return series.time_weighted_temperature(read_table(spark, data_dir, "raw_weather"))


def hourly_temp_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly mean with its 1-hour and 24-hour changes and a moving average."""
    return series.hourly_temp_change(read_table(spark, data_dir, "raw_weather"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly series with short gaps interpolated."""
    return series.hourly_gap_fill(read_table(spark, data_dir, "raw_weather"))


def smoothed_temperature(
    spark: SparkSession, data_dir: str, half_life_hours: float = 1.0
) -> DataFrame:
    """Apply time-based exponential smoothing to each city's measurements."""
    return smoothing.smoothed_temperature(
        read_table(spark, data_dir, "raw_weather"), half_life_hours
    )


def daily_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline, amplitude and phase of each city's daily temperature cycle."""
    return daily_cycle.daily_cycle_model(read_table(spark, data_dir, "raw_weather"))


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's consecutive runs of the same weather condition."""
    return conditions.condition_spells(read_table(spark, data_dir, "raw_weather"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour transition frequencies between weather conditions."""
    return conditions.condition_transitions(read_table(spark, data_dir, "raw_weather"))


def condition_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of each condition six hours ahead, given the current condition."""
    return conditions.forecast_condition_probabilities(
        read_table(spark, data_dir, "raw_weather")
    )


def city_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise temperature correlations between cities in the same region."""
    return regions.city_pair_correlation(*_read_raw_and_cities(spark, data_dir))


def city_stand_ins(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find the best proxy cities for each city within its region."""
    return regions.city_stand_ins(*_read_raw_and_cities(spark, data_dir), count)


def weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into zones connected by closely matching temperature series."""
    return regions.weather_zones(*_read_raw_and_cities(spark, data_dir))


def coverage_adjusted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's baseline temperature, adjusted for sampling bias in the hours it was polled."""
    return coverage.coverage_adjusted_temperature(
        *_read_raw_and_cities(spark, data_dir)
    )


def comfort_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hourly dew point and apparent temperature."""
    return exposure.comfort_conditions(read_table(spark, data_dir, "raw_weather"))


def frost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive frost hours and their severity."""
    return exposure.frost_episodes(read_table(spark, data_dir, "raw_weather"))
