"""Reconcile two datasets that have no unique key, such as the topic and the landing table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import is_on_utc_day
from skyledger.schemas import OBSERVATION_SCHEMA


def get_time_bounds(df: DataFrame, timestamp_col: str) -> list[Column]:
    """Return the min and max of a timestamp column as literals, suitable for predicate pushdown."""
    micros = F.unix_micros(timestamp_col)
    return [
        F.timestamp_micros(F.lit(bound).cast("long"))
        for bound in df.agg(F.min(micros), F.max(micros)).first()
    ]


def compare_row_counts(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``left_count`` and ``right_count`` for each distinct combination of ``columns``; nulls compare equal.

    A single aggregation replaces a full outer join and pre-aggregates duplicates before the shuffle.
    """
    combined_df = left.select(*columns, F.lit(True).alias("_left")).unionByName(
        right.select(*columns, F.lit(False).alias("_left"))
    )
    counts = [
        F.count_if("_left").alias("left_count"),
        F.count_if(~F.col("_left")).alias("right_count"),
    ]
    return combined_df.groupBy(*columns).agg(*counts)


def find_missing_rows(
    candidates: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Return the distinct ``candidates`` that match no row of ``existing`` on ``columns``.

    ``timestamp_col`` must be one of ``columns``. Existing rows outside the candidates' time range can't
    match, so they are filtered out at the scan. The candidates are read twice and should be materialized.
    """
    in_range_df = existing.filter(
        F.col(timestamp_col).isNull()
        | F.col(timestamp_col).between(*get_time_bounds(candidates, timestamp_col))
    )
    return (
        compare_row_counts(candidates, in_range_df, columns)
        .filter(F.col("right_count") == 0)
        .select(*columns)
    )


def topic_table_reconciliation(
    topic_df: DataFrame, table_df: DataFrame, day: date
) -> DataFrame:
    """Return the observations ingested on a UTC ``day`` whose row counts differ between the topic and the table.

    ``status`` is 'unexpected' if the row is absent from the topic, 'lost' if the table has fewer copies,
    and 'doubled' otherwise.
    """
    day_filter = is_on_utc_day(F.col("ingestion_timestamp"), day)
    counts_df = compare_row_counts(
        topic_df.filter(day_filter),
        table_df.filter(day_filter),
        OBSERVATION_SCHEMA.names,
    )
    topic_count = F.col("left_count")
    table_count = F.col("right_count")
    status = (
        F.when(topic_count == 0, "unexpected")
        .when(table_count < topic_count, "lost")
        .otherwise("doubled")
    )
    return counts_df.filter(topic_count != table_count).select(
        *OBSERVATION_SCHEMA.names,
        topic_count.alias("topic_count"),
        table_count.alias("table_count"),
        status.alias("status")
    )
