"""Commands that query and export the landing table, or derive tables from it."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.cli.options import (
    Command,
    load_configured_cities,
    require_existing_zone,
    configure_shuffle_for_input,
    read_landing_table,
)
from skyledger.functions.times import is_on_utc_day
from skyledger.jobs import exports, maintenance, retention, stored_views
from skyledger.operators.views import register_views
from skyledger.plans.catalog import named_queries

_PARAMETER_PARSERS = {
    str: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the landing table and its five views as CSV."""
    return exports.export_all(
        read_landing_table(spark, args), args.target, args.max_rows
    )


def _export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a catalog table or view, or the result of a SQL statement, as CSV."""
    if args.statement:
        exports.export_statement(spark, args.statement, args.target)
    else:
        exports.export_catalog_table(spark, args.table, args.target)


def _create_views(spark: SparkSession, args: Namespace) -> None:
    """Create the five persistent views in the catalog, alongside the landing table."""
    stored_views.store_views(spark, args.table)


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive rows processed before a cutoff and return hourly aggregates over the full history."""
    table = require_existing_zone(spark, args).raw
    archive = retention.Archive.at(spark, args.archive)
    retention.expire_history(table, archive, args.before)
    return retention.get_hourly_history(table, archive)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the landing table and its views."""
    register_views(read_landing_table(spark, args))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    query = named_queries()[args.name]
    _, _, *optional_params = inspect.signature(query).parameters.values()
    parsers = {
        parameter.name: _PARAMETER_PARSERS[parameter.annotation]
        for parameter in optional_params
    }
    overrides = {
        name: text
        for name, _, text in (assignment.partition("=") for assignment in args.set)
    }
    if not overrides.keys() <= parsers.keys():
        raise SystemExit(f"{args.name} takes {', '.join(parsers) or 'no parameters'}")
    configure_shuffle_for_input(spark, args.data)
    return query(
        spark,
        args.data,
        **{name: parsers[name](text) for name, text in overrides.items()},
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the landing table, or one day's measurements, into a table partitioned by day."""
    raw_df = require_existing_zone(spark, args).raw.read()
    filtered_df = (
        raw_df.filter(is_on_utc_day(F.col("api_timestamp"), args.day))
        if args.day
        else raw_df
    )
    return maintenance.compact_raw_by_day(filtered_df, args.target)


def _upsert_trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the rows processed on one completed day and upsert them into the hourly trend table."""
    candidates_df = require_existing_zone(spark, args).raw.read_day(args.day)
    day_df = candidates_df.filter(
        is_on_utc_day(F.col("processing_timestamp"), args.day)
    )
    trend_table = maintenance.get_trend_table(spark, args.target)
    maintenance.upsert_hourly_trend(day_df, int(f"{args.day:%Y%m%d}"), trend_table)
    return trend_table.read().drop("total")


def _curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the curated measurements table with corrected names, timestamps and units."""
    return maintenance.curate_measurements(
        require_existing_zone(spark, args).raw.read(),
        load_configured_cities(spark, args),
        args.target,
    )


COMMANDS = (
    Command("export", _export, "--target", "--zone --table --max-rows"),
    Command("export-table", _export_table, "--target", "--table --statement"),
    Command("sql", _sql, "--statement", "--zone --table --output"),
    Command("store-views", _create_views, "", "--table"),
    Command("expire", _expire, "--zone --archive --before", "--output"),
    Command("query", _query, "--data", "--set --output", choices=list(named_queries())),
    Command("compact", _compact, "--zone --target", "--day"),
    Command("upsert-trend", _upsert_trend, "--zone --target --day", "--output"),
    Command("curate", _curate, "--zone --cities --target"),
)
