"""Commands for model training and batch inference on the landing table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.options import Command, load_configured_cities, require_existing_zone
from skyledger.models import (
    climate_clusters,
    condition_classifier,
    humidity_imputation,
    rain_forecast,
    sensor_faults,
    temperature_forecast,
)
from skyledger.workspace import materialize

_MODELS = {
    "temperature": temperature_forecast,
    "rain": rain_forecast,
    "humidity": humidity_imputation,
    "condition": condition_classifier,
    "climate": climate_clusters,
    "sensor-faults": sensor_faults,
}


def _build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    raw_df = require_existing_zone(spark, args).raw.read()
    match args.name:
        case "temperature":
            return temperature_forecast.build_forecast_features(raw_df)
        case "rain":
            return rain_forecast.build_rain_features(raw_df)
        case "climate":
            return materialize(climate_clusters.climate_features(raw_df))
        case "sensor-faults":
            return sensor_faults.regional_residuals(
                raw_df, load_configured_cities(spark, args)
            )
        case _:
            return raw_df


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the whole landing table, and save it."""
    _MODELS[args.name].train(_build_features(spark, args), args.model)


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a saved model to the landing table."""
    return _MODELS[args.name].predict(_build_features(spark, args), args.model)


COMMANDS = (
    Command("train", _train, "--zone --model", "--cities", choices=list(_MODELS)),
    Command(
        "predict",
        _predict,
        "--zone --model",
        "--cities --output",
        choices=list(_MODELS),
    ),
)
