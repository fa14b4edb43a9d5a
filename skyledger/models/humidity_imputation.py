"""Impute missing or out-of-range humidity values.

The base estimate (``anchor``) is the city's mean humidity in the neighbouring hours, falling back
to the city mean and then the global mean. A linear regression corrects it for differences in
temperature and condition. A reading's own hour is excluded from the neighbouring hours, so training
sees the same gaps as inference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.meteorology import is_in_valid_range
from skyledger.functions.times import epoch_hour
from skyledger.functions.values import clamp
from skyledger.models.evaluation import TEST, report_metrics, split_for_imputation
from skyledger.models.linear import LinearModel, fit_least_squares
from skyledger.operators.scaling.joins import join_lookup, join_lookups
from skyledger.workspace import materialize, side_by_side, write_table

_NEIGHBOUR_HOUR_OFFSETS = [-3, -2, -1, 1, 2, 3]
_WEIGHT_PER_HOUR = 0.25
_DEFAULT_HUMIDITY = 50.0
_MAX_DIFFERENCE = 10.0

_LOOKUP_KEYS = {
    "hours": ["city", "clock"],
    "cities": ["city"],
    "conditions": ["weather_main"],
}
_PROFILE_COLUMNS = ("humidity", "temperature", "condition_humidity")
_FEATURES = (
    "warmer_than_near",
    "damper_than_near",
    "city_above_near",
    "warmer_than_city",
    "damper_than_city",
)


def train(rows: DataFrame, folder: str) -> None:
    """Train on the rows with a valid humidity, and save the lookup tables and model weights."""
    hourly_stats = materialize(
        _with_epoch_hour(rows.filter(is_in_valid_range("humidity")))
        .groupBy("city", "clock", "weather_main")
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in ("humidity", "temperature")),
        )
    )

    def weighted_avg(name: str) -> Column:
        return F.try_divide(
            F.sum(F.col(name) * F.col("weight")),
            F.sum(F.when(F.isnotnull(name), F.col("weight"))),
        )

    means = [weighted_avg(name).alias(name) for name in _PROFILE_COLUMNS]
    by_condition = hourly_stats.dropna(subset="weather_main").groupBy("weather_main")
    conditions = write_table(
        by_condition.agg(weighted_avg("humidity").alias("condition_humidity")),
        f"{folder}/conditions",
    )
    enriched = join_lookup(hourly_stats, conditions, ["weather_main"])
    lookups = {
        "overall": enriched.agg(F.struct(*means).alias("overall")),
        "cities": enriched.dropna(subset="city")
        .groupBy("city")
        .agg(F.struct(*means).alias("usual")),
        "hours": enriched.dropna(subset=["city", "clock"])
        .groupBy("city", "clock")
        .agg(*means, F.sum("weight").alias("weight"))
        .repartition("city")
        .withColumn("distance", F.explode(F.lit(_NEIGHBOUR_HOUR_OFFSETS)))
        .withColumn(
            "weight", F.col("weight") * F.pow(_WEIGHT_PER_HOUR, F.abs("distance"))
        )
        .groupBy("city", (F.col("clock") + F.col("distance")).alias("clock"))
        .agg(F.struct(*means).alias("near")),
    }
    side_by_side(
        rows.sparkSession,
        lambda name: lookups[name].write.parquet(f"{folder}/{name}"),
        lookups,
    )
    residual = F.col("humidity") - F.col("anchor")
    model = fit_least_squares(
        _with_features(hourly_stats, folder), _FEATURES, residual, F.col("weight")
    )
    model.save(rows.sparkSession, f"{folder}/weights")


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_humidity`` using the saved model, clamped to [0, 100]. The input humidity is ignored."""
    model = LinearModel.load(rows.sparkSession, f"{folder}/weights")
    prediction = clamp(F.col("anchor") + model.value(), 0.0, 100.0)
    return _with_features(_with_epoch_hour(rows), folder).select(
        *rows.columns, prediction.alias("predicted_humidity")
    )


def _with_epoch_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("clock", epoch_hour(F.col("api_timestamp")))


def _with_features(rows: DataFrame, folder: str) -> DataFrame:
    read = rows.sparkSession.read.parquet
    joined = join_lookups(
        rows,
        *((read(f"{folder}/{table}"), keys) for table, keys in _LOOKUP_KEYS.items()),
    )

    def temperature_delta(profile: str) -> Column:
        return clamp(
            F.col("temperature") - F.col(profile)["temperature"],
            -_MAX_DIFFERENCE,
            _MAX_DIFFERENCE,
        )

    def condition_humidity_delta(profile: str) -> Column:
        return F.col("condition_humidity") - F.col(profile)["condition_humidity"]

    has_no_neighbours = F.col("near").isNull()
    features = {
        "anchor": F.coalesce(
            "near.humidity", "usual.humidity", F.lit(_DEFAULT_HUMIDITY)
        ),
        "warmer_than_near": temperature_delta("near"),
        "damper_than_near": condition_humidity_delta("near"),
        "city_above_near": F.col("usual.humidity") - F.col("near.humidity"),
        "warmer_than_city": F.when(has_no_neighbours, temperature_delta("usual")),
        "damper_than_city": F.when(
            has_no_neighbours, condition_humidity_delta("usual")
        ),
    }
    with_fallback = joined.withColumn(
        "usual", F.coalesce("usual", read(f"{folder}/overall").scalar())
    )
    return with_fallback.withColumns(features).fillna(0.0, _FEATURES)


def impute_humidity(raw: DataFrame, folder: str) -> DataFrame:
    """Train without the held-out hours, then predict the held-out, missing and out-of-range humidity values."""
    train_df, inference_df = split_for_imputation(raw, is_in_valid_range("humidity"))
    train(train_df, folder)
    columns = (
        "city",
        "api_timestamp",
        "processing_timestamp",
        "temperature",
        "humidity",
        "row_kind",
    )
    predictions = materialize(
        predict(inference_df, folder).select(*columns, "predicted_humidity")
    )
    training_mean = F.lit(
        raw.sparkSession.read.parquet(f"{folder}/overall").first().overall.humidity
    )
    errors = (
        F.abs(prediction - F.col("humidity"))
        for prediction in (F.col("predicted_humidity"), training_mean)
    )
    report_metrics(
        predictions.filter(F.col("row_kind") == TEST),
        "mean_absolute_error",
        *errors,
        folder,
    )
    return predictions
