"""Commands that publish observations and ingest them into the landing table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.cli.options import (
    Command,
    require_existing_zone,
    configure_shuffle_for_input,
    progress_from_args,
    with_evolved_schema,
)
from skyledger.jobs import end_to_end, evolution, loading, recovery
from skyledger.schemas import (
    EXPORT_LINES_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    RAW_WEATHER_SCHEMA,
)
from skyledger.sources.csv_files import read_csv
from skyledger.sources.landing import LandingZone, create_raw_table
from skyledger.sources.response_files import scan_responses
from skyledger.sources.topics import open_topic
from skyledger.streaming import ingest, publish
from skyledger.streaming.runner import await_queries


def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Register the landing table in the catalog."""
    create_raw_table(spark, args.table, LandingZone.at(spark, args.zone).raw.path)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish landed API responses to the topic."""
    responses = scan_responses(spark, args.responses, streaming=True)
    failures = publish.failure_table(spark, args.failures)
    await_queries(
        publish.stream_publish(
            responses, open_topic(spark, args.topic), failures, progress_from_args(args)
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate the topic's messages and append them to the landing table."""
    topic = open_topic(spark, args.topic, args.partitions)
    zone = with_evolved_schema(spark, LandingZone.at(spark, args.zone), args.table)
    commits = (
        spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(args.commits)
        if args.commits
        else None
    )
    stream_args = (progress_from_args(args), args.batch_size)
    await_queries(
        ingest.stream_from_committed_offsets(
            topic, commits, args.group, zone, *stream_args, args.producer_zone
        )
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Load all of the topic's messages in one batch."""
    messages = open_topic(spark, args.topic).read_messages()
    zone = LandingZone.at(spark, args.zone)
    loading.append_raw(
        messages,
        with_evolved_schema(spark, zone, args.table),
        args.load_id,
        naive_tz=args.producer_zone,
    )


def _adopt_field(spark: SparkSession, args: Namespace) -> None:
    """Add a column for a new message field, backfill it from messages before a cutoff, and load the rest."""
    messages = open_topic(spark, args.topic).read_messages()
    zone = require_existing_zone(spark, args)
    evolution.evolve_schema(
        messages, zone, args.table, args.field, args.before, naive_tz=args.producer_zone
    )


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """List committed loads, newest first, with their read, written and rejected counts."""
    return loading.get_load_history(require_existing_zone(spark, args)).orderBy(
        F.desc("committed_at")
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the landing table with missing observations from the topic."""
    messages = open_topic(spark, args.topic).read_messages()
    table = require_existing_zone(spark, args).raw
    return _count_inserted(
        recovery.backfill_merge(messages, table, naive_tz=args.producer_zone)
    )


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Reprocess dead-letter records that have a usable temperature."""
    recovery.redrive_rejects(
        require_existing_zone(spark, args), naive_tz=args.producer_zone
    )


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore missing landing table rows from a CSV export."""
    configure_shuffle_for_input(spark, args.csv, args.zone)
    export_df = read_csv(spark, args.csv, RAW_WEATHER_SCHEMA)
    table = LandingZone.at(spark, args.zone).raw
    return _count_inserted(recovery.restore_rows(export_df, table))


def _salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore rows from a corrupt export and quarantine the lines that can't be parsed."""
    configure_shuffle_for_input(spark, args.lines, args.zone)
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(args.lines)
    table = LandingZone.at(spark, args.zone).raw
    return _count_inserted(recovery.restore_from_export(lines, table, args.quarantine))


def _count_inserted(inserted_df: DataFrame) -> DataFrame:
    return inserted_df.agg(F.count("*").alias("inserted"))


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish and ingest new API responses, then export the results."""
    configure_shuffle_for_input(spark, args.responses, args.zone)
    responses = scan_responses(spark, args.responses, streaming=True)
    topic = open_topic(spark, args.topic) if args.topic else None
    return end_to_end.run_end_to_end(
        responses, args.zone, args.target, topic, args.batch_size
    )


COMMANDS = (
    Command("run-all", _run_all, "--responses --zone --target", "--topic --batch-size"),
    Command("create-table", _create_table, "--zone", "--table"),
    Command(
        "publish",
        _publish,
        "--responses --topic --failures --progress",
        "--drain --interval",
    ),
    Command(
        "ingest",
        _ingest,
        "--topic --zone --progress",
        "--drain --interval --batch-size --group --commits --partitions --producer-zone --table",
    ),
    Command("append", _append, "--topic --zone", "--load-id --producer-zone --table"),
    Command(
        "adopt-field",
        _adopt_field,
        "--topic --zone --field --before",
        "--table --producer-zone",
    ),
    Command("status", _status, "--zone", "--output"),
    Command("backfill", _backfill, "--topic --zone", "--producer-zone"),
    Command("redrive", _redrive, "--zone", "--producer-zone"),
    Command("restore", _restore, "--csv --zone"),
    Command("salvage", _salvage, "--lines --zone --quarantine"),
)
