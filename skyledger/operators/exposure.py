"""Weather exposure metrics: thermal comfort and frost episodes.

Temperatures reported in kelvin are converted to Celsius. Values that are physically impossible in any unit are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.meteorology import (
    apparent_temperature,
    comfort_category,
    dew_point,
    null_if_out_of_range,
    normalize_to_celsius,
    is_in_valid_range,
)
from skyledger.functions.times import HOUR, add_seconds, epoch_hour
from skyledger.operators.series import hourly_means


def _valid_celsius_readings(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn(
        "temperature", normalize_to_celsius(F.col("temperature"))
    ).filter(is_in_valid_range("temperature"))


def comfort_conditions(raw_df: DataFrame) -> DataFrame:
    """Return hourly means per city, with the dew point, apparent temperature and ``comfort`` category."""
    hourly_df = hourly_means(
        _valid_celsius_readings(raw_df),
        F.avg(null_if_out_of_range("humidity")).alias("avg_humidity"),
        F.avg(null_if_out_of_range("wind_speed")).alias("avg_wind_speed"),
    )
    temp_humidity = (F.col("avg_temp"), F.col("avg_humidity"))
    metrics = {
        "dew_point": dew_point(*temp_humidity),
        "feels_like": apparent_temperature(*temp_humidity, F.col("avg_wind_speed")),
    }
    return hourly_df.withColumns(metrics).withColumn(
        "comfort", comfort_category(F.col("feels_like"))
    )


def frost_episodes(raw_df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Find runs of consecutive hours in which a city's mean temperature stayed below ``threshold``.

    ``ended_at`` is the end of the run's last hour, and ``degree_hours`` sums the hourly deficits below the threshold.
    """
    frost_hours_df = hourly_means(_valid_celsius_readings(raw_df)).filter(
        F.col("avg_temp") < threshold
    )
    episode_id = epoch_hour(F.col("hour")) - F.row_number().over(
        Window.partitionBy("city").orderBy("hour")
    )
    return (
        frost_hours_df.withColumn("episode", episode_id)
        .groupBy("city", "episode")
        .agg(
            F.min("hour").alias("started_at"),
            add_seconds(F.max("hour"), HOUR).alias("ended_at"),
            F.count("*").alias("hours"),
            F.min("avg_temp").alias("lowest_mean"),
            F.sum(threshold - F.col("avg_temp")).alias("degree_hours"),
        )
        .drop("episode")
    )
