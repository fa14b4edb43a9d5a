"""Forecast each city's hourly mean temperature three hours ahead.

A forecast starts from the current mean, or from the recent median if the current mean is a spike,
and adds a linear combination of daily seasonality and trend features. Features use only the history
available at forecast time, so one set of weights applies to all cities, including unseen ones.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, add_seconds, epoch_hour, timestamp_literal
from skyledger.functions.values import clamp, finite_or_null
from skyledger.models.evaluation import report_metrics
from skyledger.models.linear import LinearModel, fit_least_squares
from skyledger.operators.series import hourly_means
from skyledger.workspace import materialize

HOURS_AHEAD = 3

# A change of more than this many degrees within a few hours is treated as a sensor fault.
_MAX_TEMP_CHANGE = 8.0
_HISTORY_HOURS = 7 * 24
_FEATURES = ("daily_wave", "usual_move", "last_step", "last_move", "above_recent")


def build_forecast_features(raw: DataFrame) -> DataFrame:
    """Build features per hourly mean, with the target ``hour`` and its ``actual`` mean (null if unobserved)."""
    city_window = Window.partitionBy("city").orderBy("clock")

    def at_offset(column: str, hours: int) -> Column:
        return F.max(column).over(city_window.rangeBetween(hours, hours))

    def delta(reference: Column) -> Column:
        return clamp(F.col("base") - reference, -_MAX_TEMP_CHANGE, _MAX_TEMP_CHANGE)

    def daily_phase(offset_hours: int) -> Column:
        return (F.col("clock") + offset_hours) * (2 * math.pi / 24)

    def rolling_total(agg_expr: Column) -> Column:
        # Subtracting two running totals is cheaper than a sliding window, which Spark recomputes for every row.
        current, lagged = (
            city_window.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -_HISTORY_HOURS)
        )
        return agg_expr.over(current) - F.zeroifnull(agg_expr.over(lagged))

    # First Fourier harmonic of the past week's temperature changes, evaluated at the target hour.
    phase = daily_phase(0)
    target_phase = daily_phase(HOURS_AHEAD)
    terms = (
        rolling_total(F.sum(F.col("last_move") * basis(phase))) * basis(target_phase)
        for basis in (F.cos, F.sin)
    )
    harmonic = F.try_divide(2 * sum(terms), rolling_total(F.count("last_move")))
    recent_temps = F.sort_array(
        F.array("avg_temp", at_offset("avg_temp", -1), at_offset("avg_temp", -2)),
        asc=False,
    )
    daily_lags = [
        at_offset("last_move", HOURS_AHEAD - lag_hours)
        for lag_hours in range(24, _HISTORY_HOURS + 1, 24)
    ]
    avg_delta = F.try_divide(
        sum(map(F.zeroifnull, daily_lags)),
        sum(lag.isNotNull().cast("int") for lag in daily_lags),
    )
    is_spike = F.abs(F.col("avg_temp") - F.col("recent")) > _MAX_TEMP_CHANGE
    return (
        hourly_means(raw)
        .withColumn("clock", epoch_hour(F.col("hour")))
        .withColumn("recent", F.coalesce(recent_temps[1], "avg_temp"))
        .withColumn(
            "base", F.when(is_spike, F.col("recent")).otherwise(F.col("avg_temp"))
        )
        .withColumns(
            {
                "last_step": delta(at_offset("base", -1)),
                "last_move": delta(at_offset("base", -HOURS_AHEAD)),
            }
        )
        .withColumns(
            {
                "daily_wave": harmonic,
                "usual_move": avg_delta,
                "above_recent": delta(F.col("recent")),
            }
        )
        .select(
            "city",
            add_seconds(F.col("hour"), HOURS_AHEAD * HOUR).alias("hour"),
            at_offset("avg_temp", HOURS_AHEAD).alias("actual"),
            F.col("avg_temp").alias("persistence"),
            "base",
            *_FEATURES,
        )
        .fillna(0.0, _FEATURES)
    )


def train(features: DataFrame, folder: str) -> None:
    """Train on the labelled rows from ``build_forecast_features`` and save the model weights."""
    label = clamp(F.col("actual") - F.col("base"), -_MAX_TEMP_CHANGE, _MAX_TEMP_CHANGE)
    model = fit_least_squares(
        features.filter(F.col("actual").isNotNull()), _FEATURES, label
    )
    model.save(features.sparkSession, f"{folder}/weights")


def predict(features: DataFrame, folder: str) -> DataFrame:
    """Compute the ``predicted`` mean for rows from ``build_forecast_features`` using the saved model."""
    model = LinearModel.load(features.sparkSession, f"{folder}/weights")
    prediction = F.coalesce(
        finite_or_null(F.col("base") + model.value()), "persistence"
    )
    return features.select(
        "city", "hour", "actual", "persistence", prediction.alias("predicted")
    )


def forecast_temperature(raw: DataFrame, test_from: datetime, folder: str) -> DataFrame:
    """Train on the hours before ``test_from``, forecast the rest, and evaluate against a persistence baseline."""
    features = materialize(
        build_forecast_features(raw).filter(F.col("actual").isNotNull())
    )
    is_test = F.col("hour") >= timestamp_literal(test_from)
    train(features.filter(~is_test), folder)
    predictions = predict(features.filter(is_test), folder)
    errors = (
        F.abs(F.col(column) - F.col("actual"))
        for column in ("predicted", "persistence")
    )
    report_metrics(predictions, "mean_absolute_error", *errors, folder)
    return predictions
