"""Redrive, backfill and restore missing observations into the landing table. All jobs are idempotent."""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.export_lines import (
    get_malformed_lines,
    get_valid_lines,
    parse_export_lines,
)
from skyledger.operators.messages import (
    TYPE_ERROR,
    get_accepted_messages,
    decode_messages,
    optional_number,
    with_processing_timestamp,
)
from skyledger.operators.reconciliation import find_missing_rows
from skyledger.schemas import (
    OBSERVATION_SCHEMA,
    RAW_WEATHER_SCHEMA,
    REJECTION_SCHEMA,
    build_schema,
)
from skyledger.sources.folders import replace_table
from skyledger.sources.landing import LandingZone
from skyledger.sources.tables import AppendTable
from skyledger.workspace import materialize


def _with_rejection_schema(table: AppendTable) -> AppendTable:
    base_schema = StructType(
        [field for field in table.schema if field.name not in REJECTION_SCHEMA.names]
    )
    return replace(table, schema=build_schema(REJECTION_SCHEMA, base_schema))


def read_redriven_rows(zone: LandingZone) -> DataFrame:
    """Return landing table rows redriven from dead letters, with their topic position and the load that rejected them."""
    return (
        _with_rejection_schema(zone.raw).read().filter(F.col("rejected_in").isNotNull())
    )


def redrive_rejects(
    zone: LandingZone, clock: Column | None = None, naive_tz: str = "UTC"
) -> None:
    """Move dead letters with a usable temperature to the landing table, setting invalid fields to null.

    Each row retains its message's topic position and load ID, which readers of the nine-column schema don't see.
    If the job fails between the append and the delete, the next run uses these to skip rows already written.
    """
    table = _with_rejection_schema(zone.raw)
    type_errors_df = (
        zone.dead_letters.read()
        .filter(F.col("reason") == TYPE_ERROR)
        .select(*REJECTION_SCHEMA.names, "value")
    )
    usable_df = with_processing_timestamp(
        decode_messages(type_errors_df, naive_tz).filter(
            F.col("temperature").isNotNull()
        ),
        clock,
    )
    base_columns = [*REJECTION_SCHEMA.names, *RAW_WEATHER_SCHEMA.names]
    extra_columns = [
        optional_number(name).alias(name)
        for name in table.schema.names
        if name not in base_columns
    ]
    recovered_df = materialize(usable_df.select(*base_columns, *extra_columns))
    if recovered_df.isEmpty():
        return
    load_id = f"redrive-{uuid.uuid4().hex}"
    table.append(
        recovered_df.join(read_redriven_rows(zone), REJECTION_SCHEMA.names, "anti"),
        load_id,
    )
    zone.dead_letters.remove(recovered_df, load_id)


def backfill_merge(
    messages: DataFrame,
    table: AppendTable,
    clock: Column | None = None,
    naive_tz: str = "UTC",
) -> DataFrame:
    """Insert distinct accepted observations missing from the table, then read back and return the inserted rows."""
    observations_df = materialize(
        get_accepted_messages(decode_messages(messages, naive_tz)).select(
            *OBSERVATION_SCHEMA.names
        )
    )
    missing_df = find_missing_rows(
        observations_df, table.read(), OBSERVATION_SCHEMA.names, "ingestion_timestamp"
    )
    return _insert_rows(with_processing_timestamp(missing_df, clock), table, "backfill")


def read_exported_csv(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse valid export lines into typed rows, overwriting the table at ``quarantine_path`` with malformed lines."""
    parsed_df = materialize(parse_export_lines(lines_df))
    replace_table(get_malformed_lines(parsed_df).hint("rebalance"), quarantine_path)
    return get_valid_lines(parsed_df)


def restore_from_export(
    lines_df: DataFrame, table: AppendTable, quarantine_path: str
) -> DataFrame:
    """Restore the valid lines of a possibly corrupt export, then read back and return the inserted rows."""
    return restore_rows(read_exported_csv(lines_df, quarantine_path), table)


def restore_rows(exported_df: DataFrame, table: AppendTable) -> DataFrame:
    """Insert distinct exported rows missing from the table, then read back and return the inserted rows."""
    return _insert_rows(
        find_missing_rows(
            exported_df, table.read(), RAW_WEATHER_SCHEMA.names, "processing_timestamp"
        ),
        table,
        "restore",
    )


def _insert_rows(df: DataFrame, table: AppendTable, job_name: str) -> DataFrame:
    load_id = f"{job_name}-{uuid.uuid4().hex}"
    table.append(df, load_id)
    return table.read_load(load_id)
