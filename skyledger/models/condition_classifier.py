"""Impute missing weather conditions by ranking candidate labels.

Candidates come from five sources: the city's nearest reading in an earlier hour, its nearest in a
later hour, the city's mode, the mode of readings with similar measurements, and the global mode.
A single logistic regression scores the candidates and the highest score wins. Labels are not used
as features, so the model's size is independent of label cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, add_seconds, epoch_hour, seconds_between
from skyledger.functions.values import clamp
from skyledger.models.evaluation import TEST, report_metrics, split_for_imputation
from skyledger.models.linear import LinearModel, fit_logistic
from skyledger.operators.scaling.joins import join_lookups
from skyledger.operators.views import with_group_percentage
from skyledger.workspace import materialize, side_by_side

_NEIGHBOUR_HOUR_OFFSETS = [-2, -1, 1, 2]

# Additive smoothing, so that unseen conditions keep a non-zero probability.
_MIN_SHARE = 0.01

# Profiles with few samples overfit the readings they are scored on. At this sample count a profile gets 50% weight.
_SMOOTHING_PRIOR_COUNT = 50

# Labels are hashed into buckets to bound the size of a profile regardless of label cardinality.
_PROFILE_HASH_BUCKETS = 4096

# Join the largest table first, so that rows are still narrow if they have to be shuffled.
_LOOKUP_KEYS = {"hours": ["city", "clock"], "cities": ["city"], "cells": ["cell"]}

_CANDIDATE_COLUMNS = (
    "before.label",
    "after.label",
    "city_proposal",
    "cell_proposal",
    "commonest",
)


def _with_lookup_keys(rows: DataFrame) -> DataFrame:
    """Add the join keys ``clock`` (epoch hour) and ``cell`` (binned temperature, humidity and wind speed)."""
    bins = (
        F.floor(clamp(F.col("temperature"), -2.0, 4.0)),
        F.floor(clamp(F.col("humidity"), 0.0, 100.0) / 10),
        F.floor(clamp(F.col("wind_speed"), 0.0, 16.0) / 4),
    )
    cell = F.concat_ws(
        "/", *(F.coalesce(bin_id.cast("string"), F.lit("")) for bin_id in bins)
    )
    return rows.withColumns({"cell": cell, "clock": epoch_hour(F.col("api_timestamp"))})


def _label_counts(sightings: DataFrame, *keys: str) -> DataFrame:
    return sightings.groupBy(*keys, "weather_main").agg(
        F.sum("count").alias("count"), F.count("*").alias("sightings")
    )


def _most_frequent_label() -> Column:
    return F.min(F.struct(-F.col("count"), "weather_main"))["weather_main"].alias(
        "commonest"
    )


def _label_bucket(label: Column) -> Column:
    return F.pmod(F.hash(label), F.lit(_PROFILE_HASH_BUCKETS))


def _bucket_shares(sightings: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in ("count", "sightings")]
    by_bucket = _label_counts(sightings, *keys).groupBy(
        *keys, _label_bucket(F.col("weather_main")).alias("slot")
    )
    bucket_counts = by_bucket.agg(_most_frequent_label().alias("weather_main"), *sums)
    return with_group_percentage(bucket_counts, "count", keys).withColumn(
        "share", F.col("percentage") / 100
    )


def _bucket_share_map() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias("shares")


def _build_label_profiles(sightings: DataFrame, key: str, name: str) -> DataFrame:
    profile_weight = F.sum("sightings") ** 2 / (
        F.sum("sightings") ** 2 + _SMOOTHING_PRIOR_COUNT**2
    )
    profile = F.struct(
        _most_frequent_label(), _bucket_share_map(), profile_weight.alias("trust")
    )
    return _bucket_shares(sightings, key).groupBy(key).agg(profile.alias(name))


def _smoothed_share(profile: str, label: Column) -> Column:
    """Return a label's share in a profile, shrunk towards its global share by a factor of ``1 - trust``."""
    share, prior = (
        F.zeroifnull(F.try_element_at(shares, _label_bucket(label)))
        for shares in (f"{profile}.shares", "shares")
    )
    return prior + F.zeroifnull(f"{profile}.trust") * (share - prior)


def _neighbouring_conditions(sightings: DataFrame) -> DataFrame:
    """Return the last condition in the preceding hours and the first in the following hours, per city and hour."""
    first, last = (
        F.struct(F.col(ts).alias("at"), F.col("weather_main").alias("label"))
        for ts in ("first", "last")
    )
    hour_offset = F.col("distance")
    return (
        sightings.dropna(subset=["city", "clock"])
        .groupBy("city", "clock")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
        .repartition("city")
        .withColumn("distance", F.explode(F.lit(_NEIGHBOUR_HOUR_OFFSETS)))
        .groupBy("city", (F.col("clock") + hour_offset).alias("clock"))
        .agg(
            F.max(F.when(hour_offset > 0, F.col("last"))).alias("before"),
            F.min(F.when(hour_offset < 0, F.col("first"))).alias("after"),
        )
    )


def _with_candidates(keyed_df: DataFrame, folder: str) -> DataFrame:
    read = keyed_df.sparkSession.read.parquet
    joined = join_lookups(
        keyed_df,
        *((read(f"{folder}/{table}"), keys) for table, keys in _LOOKUP_KEYS.items()),
    )
    top_label, shares_json = (
        read(f"{folder}/overall")
        .select("commonest", F.to_json(F.map_entries("shares")))
        .first()
    )
    entries = F.from_json(F.lit(shares_json), "array<struct<key: int, value: double>>")
    enriched = joined.withColumns(
        {
            "commonest": F.lit(top_label).cast("string"),
            "shares": F.map_from_entries(entries),
        }
    )

    def get_candidate(profile: str) -> Column:
        mode = F.col(profile)["commonest"]
        return F.when(
            _smoothed_share(profile, mode)
            > _smoothed_share(profile, F.col("commonest")),
            mode,
        )

    return enriched.withColumns(
        {
            "city_proposal": get_candidate("of_city"),
            "cell_proposal": get_candidate("of_cell"),
        }
    )


def _candidate_features(candidate: Column) -> dict[str, Column]:
    """Build the features of a candidate label. Values are quantized so that identical training examples merge."""

    def score_agreement(neighbour: str) -> Column:
        gap_hours = (
            F.abs(seconds_between(F.col(neighbour)["at"], F.col("api_timestamp")))
            / HOUR
        )
        decay_weight = F.rint(4 * F.pow(0.5, gap_hours)) / 4
        return F.zeroifnull(
            F.when(F.col(neighbour)["label"] == candidate, decay_weight).otherwise(
                -decay_weight
            )
        )

    def log_share(profile: str) -> Column:
        return F.rint(4 * F.log(_MIN_SHARE + _smoothed_share(profile, candidate))) / 4

    return {
        "agrees_with_before": score_agreement("before"),
        "agrees_with_after": score_agreement("after"),
        "city_log_share": log_share("of_city"),
        "cell_log_share": log_share("of_cell"),
    }


def train(rows: DataFrame, folder: str) -> None:
    """Train on the rows that have a condition, and save the candidate lookup tables and model weights."""
    observations = materialize(
        _with_lookup_keys(rows.filter(F.col("weather_main").isNotNull()))
        .groupBy("city", "clock", "cell", "weather_main")
        .agg(
            F.count("*").alias("count"),
            F.min("api_timestamp").alias("first"),
            F.max("api_timestamp").alias("last"),
        )
    )
    lookups = {
        "overall": _bucket_shares(observations).agg(
            _most_frequent_label(), _bucket_share_map()
        ),
        "cells": _build_label_profiles(observations, "cell", "of_cell"),
        "cities": _build_label_profiles(
            observations.dropna(subset="city"), "city", "of_city"
        ),
        "hours": _neighbouring_conditions(observations),
    }
    side_by_side(
        rows.sparkSession,
        lambda name: lookups[name].write.parquet(f"{folder}/{name}"),
        lookups,
    )

    midpoint = add_seconds(
        F.col("first"), seconds_between(F.col("first"), F.col("last")) / 2
    )
    features = _candidate_features(F.col("proposal"))
    examples = (
        _with_candidates(observations.withColumn("api_timestamp", midpoint), folder)
        .withColumn(
            "proposal", F.explode(F.array_distinct(F.array(*_CANDIDATE_COLUMNS)))
        )
        .dropna(subset="proposal")
        .withColumns(features)
    )
    model = fit_logistic(
        examples,
        list(features),
        F.col("proposal") == F.col("weather_main"),
        F.col("count"),
    )
    model.save(rows.sparkSession, f"{folder}/weights")


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_main`` using the saved model. The input condition and description are ignored."""
    model = LinearModel.load(rows.sparkSession, f"{folder}/weights")

    def score(candidate: Column) -> Column:
        return F.struct(
            model.value(_candidate_features(candidate)).alias("odds"),
            candidate.alias("label"),
        )

    # Skip scoring in the common case where all sources give the same candidate.
    candidates = F.col("proposals")
    best = F.when(F.size(candidates) == 1, candidates[0]).otherwise(
        F.array_max(F.transform(candidates, score))["label"]
    )
    distinct_labels = F.array_except(
        F.array(*_CANDIDATE_COLUMNS), F.array(F.lit(None).cast("string"))
    )
    candidates_df = _with_candidates(_with_lookup_keys(rows), folder).withColumn(
        "proposals", distinct_labels
    )
    return candidates_df.select(*rows.columns, best.alias("predicted_main"))


def classify_condition(raw: DataFrame, folder: str) -> DataFrame:
    """Train without the held-out hours, then predict the held-out and missing conditions."""
    train_df, inference_df = split_for_imputation(
        raw, F.col("weather_main").isNotNull()
    )
    train(train_df, folder)
    columns = (
        "city",
        "api_timestamp",
        "processing_timestamp",
        "temperature",
        "weather_main",
        "row_kind",
    )
    predictions = materialize(
        predict(inference_df, folder).select(*columns, "predicted_main")
    )
    majority_label = F.lit(
        raw.sparkSession.read.parquet(f"{folder}/overall").first().commonest
    )
    matches = (
        prediction == F.col("weather_main")
        for prediction in (F.col("predicted_main"), majority_label)
    )
    report_metrics(
        predictions.filter(F.col("row_kind") == TEST), "accuracy", *matches, folder
    )
    return predictions
