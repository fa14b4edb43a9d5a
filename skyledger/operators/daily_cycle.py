"""Harmonic regression of each city's temperature on a 24-hour cycle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_hour_of_day
from skyledger.operators.series import hourly_means


def daily_cycle_model(raw_df: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit ``level + cos_coef * cos(a) + sin_coef * sin(a)`` to each city's hourly means by least squares.

    ``a`` is the UTC hour of day as an angle. Cities with fewer than ``min_hours_of_day`` distinct
    hours of day are excluded because the fit would be unreliable. The normal equations are solved in
    closed form, and residuals reuse the same partitioning to avoid another shuffle.
    """
    city_window = Window.partitionBy("city")
    angle = F.col("hour_of_day") * (2 * math.pi / 24)

    def covariance(x_col: str, y_col: str) -> Column:
        return F.covar_pop(x_col, y_col).over(city_window)

    def solve_coefficient(feature: str, other_feature: str) -> Column:
        return F.try_divide(
            covariance(feature, "avg_temp") * covariance(other_feature, other_feature)
            - covariance(other_feature, "avg_temp") * covariance("cos", "sin"),
            covariance("cos", "cos") * covariance("sin", "sin")
            - covariance("cos", "sin") ** 2,
        )

    deseasonalized_temp = (
        F.col("avg_temp")
        - F.col("cos_coef") * F.col("cos")
        - F.col("sin_coef") * F.col("sin")
    )
    return (
        hourly_means(raw_df)
        .withColumn("hour_of_day", utc_hour_of_day(F.col("hour")))
        .withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})
        .withColumns(
            {
                "covered": F.size(F.collect_set("hour_of_day").over(city_window)),
                "cos_coef": solve_coefficient("cos", "sin"),
                "sin_coef": solve_coefficient("sin", "cos"),
            }
        )
        .filter(F.col("covered") >= min_hours_of_day)
        .groupBy("city")
        .agg(
            F.count("*").alias("hours"),
            F.avg(deseasonalized_temp).alias("level"),
            F.max("cos_coef").alias("cos_coef"),
            F.max("sin_coef").alias("sin_coef"),
            F.max(F.hypot("cos_coef", "sin_coef")).alias("amplitude"),
            F.stddev_pop(deseasonalized_temp).alias("rmse"),
        )
    )
