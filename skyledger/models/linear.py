"""Linear and logistic models: fitted by MLlib, stored as one row, and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.workspace import materialize

# A small L2 penalty keeps the fit solvable with constant or duplicate features, with negligible bias.
_RIDGE_PENALTY = 1e-4

# Caps the intercept, which would be infinite for single-class training data.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. All are zero if the training set was empty."""

    intercept: float
    weights: Mapping[str, float]

    def value(self, features: Mapping[str, Column] | None = None) -> Column:
        """Return the intercept plus the weighted sum of the feature columns, or of ``features`` if given."""
        terms = (
            (features[name] if features else F.col(name)) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the positive-class probability of a logistic model."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        model_df = spark.range(0, 1, 1, 1).select(
            F.lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        model_df.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        intercept, weights = (
            spark.read.schema("intercept double, weights map<string,double>")
            .parquet(path)
            .first()
        )
        return cls(intercept, dict(sorted(weights.items())))


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | int = 1,
) -> LinearModel:
    """Fit a linear regression for ``label`` using the normal equations. ``weight`` is the row count per example."""
    labelled = examples.select(
        *features, label.cast("double").alias("label"), F.lit(weight).alias("weight")
    )
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"),
        labelled,
        features,
    )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | int = 1,
) -> LinearModel:
    """Fit a logistic regression for the boolean ``label``.

    Identical examples are merged into one weighted row, so each optimiser iteration scans few rows
    when the features have low cardinality.
    """
    merged = examples.groupBy(*features, label.cast("double").alias("label")).agg(
        F.sum(F.lit(weight)).alias("weight")
    )
    model = _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="weight", tol=1e-4),
        merged,
        features,
    )
    return LinearModel(
        max(-_MAX_LOG_ODDS, min(_MAX_LOG_ODDS, model.intercept)), model.weights
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    train_df = materialize(examples)
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
