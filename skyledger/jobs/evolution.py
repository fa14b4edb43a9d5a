"""Schema evolution: add a landing table column for a numeric field that producers have started sending."""

import re
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.jobs.loading import WORKING_COLUMNS, append_raw
from skyledger.operators.messages import (
    get_accepted_messages,
    decode_messages,
    optional_number,
)
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.partitioning import spread
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.landing import LandingZone, named_table
from skyledger.sources.rewrites import rewrite_loads
from skyledger.sources.tables import AppendTable
from skyledger.workspace import materialize


def evolve_schema(
    messages: DataFrame,
    zone: LandingZone,
    table_name: str,
    field: str,
    loaded_before: datetime,
    clock: Column | None = None,
    naive_tz: str = "UTC",
) -> LandingZone:
    """Add the nullable column ``field`` to the catalog table, backfill it from the topic, and load later messages.

    Messages that arrived before ``loaded_before`` add no rows: each existing row gets the maximum value among those
    that match it on all eight observation fields. Later messages are loaded as usual. Non-numeric or non-finite values
    become null without rejecting the message. Idempotent. Returns the evolved zone for subsequent loads.
    """
    if (
        not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", field)
        or field.lower() in WORKING_COLUMNS
    ):
        raise ValueError(f"{field!r} can't be the name of a new column")
    spark = messages.sparkSession
    if field not in spark.table(table_name).columns:
        column_ddl = f"`{field}` DOUBLE COMMENT 'The number under the key {field}; null where a message had none'"
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({column_ddl})",
            {"name": table_name},
        )
    evolved_zone = replace(zone, raw=named_table(spark, table_name))
    is_loaded = F.col("broker_timestamp") < timestamp_literal(loaded_before)
    load_id = f"with-{field}-from-{loaded_before.astimezone(UTC):%Y%m%dT%H%M%S}Z"
    if not evolved_zone.raw.has(load_id):
        _backfill_column(
            evolved_zone.raw,
            field,
            decode_messages(spread(messages.filter(is_loaded)), naive_tz),
        )
    append_raw(
        messages.filter(~is_loaded),
        evolved_zone,
        load_id,
        clock=clock,
        naive_tz=naive_tz,
    )
    return evolved_zone


def _backfill_column(table: AppendTable, field: str, decoded_df: DataFrame) -> None:
    values_df = get_accepted_messages(decoded_df).select(
        *OBSERVATION_SCHEMA.names, optional_number(field).alias("_sent")
    )
    lookup_df = materialize(
        values_df.dropna(subset="_sent")
        .groupBy(*OBSERVATION_SCHEMA.names)
        .agg(F.max("_sent").alias("_sent"))
    )

    def find_rows_to_backfill(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.filter(F.col(field).isNull()),
            lookup_df,
            OBSERVATION_SCHEMA.names,
            "semi",
        )

    def backfill_rows(df: DataFrame, _load_id: str) -> DataFrame:
        return join_lookup(df, lookup_df, OBSERVATION_SCHEMA.names).withColumn(
            field, F.coalesce(field, "_sent")
        )

    rewrite_loads(table, f"fill-{field}", find_rows_to_backfill, backfill_rows)
