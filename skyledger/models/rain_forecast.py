"""Forecast each city's next-hour precipitation probability by logistic regression on the current hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.meteorology import null_if_out_of_range
from skyledger.functions.times import HOUR, add_seconds, epoch_hour, timestamp_literal
from skyledger.models.evaluation import report_metrics
from skyledger.models.linear import LinearModel, fit_logistic
from skyledger.operators.conditions import readings_with_condition
from skyledger.operators.views import city_hour_keys
from skyledger.workspace import materialize

# Condition groups that count as precipitation.
WET_CONDITIONS = ("Rain", "Drizzle", "Snow", "Thunderstorm")

_FEATURES = ("any_wet", "wet_share", "ends_wet", "ends_clear", "wet_before", "dampness")


def build_rain_features(raw: DataFrame) -> DataFrame:
    """Build features per city and observed hour, with the next ``hour`` and its ``wet`` label (null if unobserved)."""
    is_wet = F.col("weather_main").isin(*WET_CONDITIONS)

    def latest_matches(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("api_timestamp"))).eqNullSafe(
            F.max("api_timestamp")
        )

    def is_wet_at_offset(hours: int) -> Column:
        city_window = Window.partitionBy("city").orderBy(epoch_hour(F.col("hour")))
        return F.max("any_wet").over(city_window.rangeBetween(hours, hours))

    hourly = (
        readings_with_condition(raw)
        .groupBy(*city_hour_keys())
        .agg(
            F.max(is_wet).alias("any_wet"),
            F.round(F.avg(is_wet.cast("int")), 1).alias("wet_share"),
            latest_matches(is_wet).alias("ends_wet"),
            latest_matches(F.col("weather_main") == "Clear").alias("ends_clear"),
            F.round((F.avg(null_if_out_of_range("humidity")) - 75) / 25, 1).alias(
                "dampness"
            ),
        )
        .withColumns({"wet_before": is_wet_at_offset(-1), "wet": is_wet_at_offset(1)})
    )
    return hourly.select(
        "city",
        add_seconds(F.col("hour"), HOUR).alias("hour"),
        "wet",
        F.col("any_wet").alias("previous_wet"),
        *(F.zeroifnull(F.col(name).cast("double")).alias(name) for name in _FEATURES),
    )


def train(features: DataFrame, folder: str) -> None:
    """Train on the labelled rows from ``build_rain_features`` and save the model weights."""
    model = fit_logistic(
        features.filter(F.col("wet").isNotNull()), _FEATURES, F.col("wet")
    )
    model.save(features.sparkSession, f"{folder}/weights")


def predict(features: DataFrame, folder: str) -> DataFrame:
    """Predict ``probability`` for rows from ``build_rain_features`` using the saved model."""
    model = LinearModel.load(features.sparkSession, f"{folder}/weights")
    return features.select(
        "city", "hour", "wet", "previous_wet", model.probability().alias("probability")
    )


def forecast_rain(raw: DataFrame, test_from: datetime, folder: str) -> DataFrame:
    """Train on the hours before ``test_from``, forecast the rest, and evaluate against the historical base rate."""
    features = materialize(build_rain_features(raw))
    is_test = F.col("hour") >= timestamp_literal(test_from)
    train(features.filter(~is_test), folder)
    predictions = predict(features.filter(is_test & F.col("wet").isNotNull()), folder)
    history = features.filter(
        add_seconds(F.col("hour"), -HOUR) < timestamp_literal(test_from)
    )
    base_rate = F.lit(history.agg(F.avg("any_wet")).first()[0])
    errors = (
        (prediction - F.col("wet").cast("double")) ** 2
        for prediction in (F.col("probability"), base_rate)
    )
    report_metrics(predictions, "brier_score", *errors, folder)
    return predictions
