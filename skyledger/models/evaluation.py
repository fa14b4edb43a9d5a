"""Train/test splitting and model evaluation against a baseline."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.times import utc_hour_of_day
from skyledger.workspace import write_table

_log = logging.getLogger(__name__)

# Hold out whole hours so that duplicates of test rows cannot leak into the training set.
HELD_OUT_HOURS = (0, 6, 12, 18)

TEST = "test"
IMPUTED = "imputed"


def split_for_imputation(
    raw: DataFrame, is_known: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into training and inference rows. The latter get a ``row_kind``: 'test' if labelled, else 'imputed'."""
    has_label = is_known.eqNullSafe(True)
    is_held_out = (
        utc_hour_of_day(F.col("api_timestamp")).isin(*HELD_OUT_HOURS).eqNullSafe(True)
    )
    inference_df = raw.filter(~has_label | is_held_out).withColumn(
        "row_kind", F.when(has_label, TEST).otherwise(IMPUTED)
    )
    return raw.filter(has_label & ~is_held_out), inference_df


def report_metrics(
    test_df: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    folder: str,
) -> Row:
    """Average the per-row model and baseline scores, log them, and write them to the model folder."""
    scores = test_df.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("test_rows"),
        F.avg(model_score.cast("double")).alias("model"),
        F.avg(baseline_score.cast("double")).alias("baseline"),
    )
    result = write_table(scores, f"{folder}/evaluation").first()
    _log.info("%s: %s", folder, result.asDict())
    return result
