"""Adjust city mean temperatures for differences in the hours they were polled.

Each hourly mean is modelled as a city level plus a region-hour effect (two-way fixed effects). Starting
from zero effects, levels and effects are alternately updated to the mean residual of the other.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators.regions import regional_cities
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.partitioning import apply_by_group_size
from skyledger.operators.series import hourly_means
from skyledger.workspace import materialize

_RESULT_SCHEMA = (
    "city string, region string, hours bigint, plain_temp double, adjusted_temp double"
)


def coverage_adjusted_temperature(
    raw: DataFrame, cities: DataFrame, passes: int = 10
) -> DataFrame:
    """Return each listed city's unadjusted mean of hourly means and its adjusted mean after ``passes`` iterations.

    Regions are independent. A region whose hourly means fit in one task is solved with pandas, at the
    cost of one shuffle. Larger regions use an iterative distributed solver that gives the same result.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    with_region = hourly_means(raw).join(regional_cities(cities), "city")
    hourly = materialize(with_region.withColumn("hour", epoch_hour(F.col("hour"))))
    solvers = (
        partial(solver, passes=passes)
        for solver in (_solve_with_pandas, _solve_distributed)
    )
    return apply_by_group_size(hourly, ["region"], *solvers)


def _solve_with_pandas(hourly: DataFrame, passes: int) -> DataFrame:
    def solve_region(pdf: pd.DataFrame) -> pd.DataFrame:
        (city_idx, city_names), (hour_idx, _) = pd.factorize(pdf["city"]), pd.factorize(
            pdf["hour"]
        )
        means = pdf["avg_temp"].to_numpy()
        hours_per_city = np.bincount(city_idx)
        cities_per_hour = np.bincount(hour_idx)
        levels = unadjusted = np.bincount(city_idx, means) / hours_per_city
        for _ in range(passes - 1):
            effects = np.bincount(hour_idx, means - levels[city_idx]) / cities_per_hour
            levels = np.bincount(city_idx, means - effects[hour_idx]) / hours_per_city
        city_stats = {
            "hours": hours_per_city,
            "plain_temp": unadjusted,
            "adjusted_temp": levels,
        }
        return pd.DataFrame(
            {"city": city_names, "region": pdf["region"].iat[0], **city_stats}
        )

    return hourly.groupBy("region").applyInPandas(solve_region, _RESULT_SCHEMA)


def _solve_distributed(hourly: DataFrame, passes: int) -> DataFrame:
    level = F.avg(F.col("avg_temp") - F.col("effect"))
    hourly = materialize(hourly)
    with_effects = hourly.withColumn("effect", F.lit(0.0))
    for _ in range(passes - 1):
        with_levels = with_effects.withColumn(
            "level", level.over(Window.partitionBy("city"))
        )
        effects = with_levels.groupBy("region", "hour").agg(
            F.avg(F.col("avg_temp") - F.col("level")).alias("effect")
        )
        with_effects = join_lookup(
            hourly, materialize(effects), ["region", "hour"], "inner"
        )
    return with_effects.groupBy("city", "region").agg(
        F.count("*").alias("hours"),
        F.avg("avg_temp").alias("plain_temp"),
        level.alias("adjusted_temp"),
    )
