"""Shared CLI options and helpers that resolve them to job inputs."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import time_zone
from skyledger.jobs.loading import DEFAULT_GROUP
from skyledger.schemas import CITIES_SCHEMA
from skyledger.session import configure_shuffle_partitions
from skyledger.sources.folders import Folder
from skyledger.sources.landing import LandingZone, named_table, scan_raw
from skyledger.streaming.runner import Progress

OPTIONS = {
    "--responses": {"help": "folder of API responses, as JSON lines"},
    "--topic": {
        "help": "kafka://host:port/name[?connector options], or a folder that stands for a topic"
    },
    "--zone": {"help": "folder of the landing table and its side tables"},
    "--progress": {"help": "folder in which the stream saves its position and state"},
    "--target": {"help": "folder of the job's output"},
    "--failures": {"help": "folder of the table of failed polls"},
    "--csv": {"help": "folder of an intact CSV export of the landing table"},
    "--lines": {"help": "Parquet table of an export's lines"},
    "--quarantine": {"help": "folder for the damaged lines"},
    "--cities": {"help": "Parquet table of the cities to poll"},
    "--data": {"help": "folder that holds the tables as <name>.parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--model": {"help": "folder of the saved model; training needs a new one"},
    "--statement": {"help": "SQL over raw_weather and the five views"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--drain": {"action": "store_true", "help": "stop once the backlog is worked off"},
    "--interval": {
        "type": float,
        "default": Progress.interval_seconds,
        "help": "seconds between batches",
    },
    "--batch-size": {"type": int, "help": "about how many messages make a batch"},
    "--group": {
        "default": DEFAULT_GROUP,
        "help": "reader group; each has a position of its own",
    },
    "--commits": {
        "help": "Parquet table of offset commits to take the group's first positions from"
    },
    "--partitions": {
        "type": int,
        "help": "the Kafka topic's number of partitions, needed with --commits",
    },
    "--producer-zone": {
        "type": time_zone,
        "default": "UTC",
        "help": "time zone of message times without an offset",
    },
    "--load-id": {"help": "name of the load; one that is already stored is skipped"},
    "--max-rows": {"type": int, "help": "row cap for each export"},
    "--day": {"type": date.fromisoformat, "help": "a UTC day, like 2025-10-26"},
    "--table": {
        "default": "raw_weather",
        "help": "name in the catalog; export and sql read it if no --zone is given",
    },
    "--archive": {"help": "folder of the expired rows and their summary"},
    "--before": {
        "type": datetime.fromisoformat,
        "help": "a time with its offset, like 2025-10-26T00:00Z",
    },
    "--field": {"help": "key of the messages, and name of the new column"},
}


@dataclass(frozen=True)
class Command:
    """A subcommand: the function to ``run``, its ``OPTIONS``, and the ``choices`` if it takes a name."""

    name: str
    run: Callable[[SparkSession, Namespace], DataFrame | None]
    required: str
    optional: str = ""
    choices: Sequence[str] = ()


def require_option(args: Namespace, option: str) -> str:
    """Return an option that only some of a command's choices require, or exit if it is missing."""
    value = getattr(args, option)
    if value is None:
        raise SystemExit(f"{args.name} needs --{option}")
    return value


def progress_from_args(args: Namespace) -> Progress:
    """Build a stream's checkpoint and trigger settings from the CLI arguments."""
    return Progress(args.progress, args.drain, args.interval)


def configure_shuffle_for_input(spark: SparkSession, *paths: str) -> None:
    """Set a batch job's shuffle partition count from the total size of its input directories."""
    configure_shuffle_partitions(
        spark, sum(Folder(spark, path).size_in_bytes() for path in paths)
    )


def require_existing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    """Return the input landing zone. Exit if it is missing, so a mistyped path can't overwrite output with no rows."""
    zone = LandingZone.at(spark, args.zone)
    if not Folder(spark, zone.raw.path).exists():
        raise SystemExit(f"there is no landing table at {zone.raw.path}")
    configure_shuffle_for_input(spark, zone.raw.path)
    return zone


def read_landing_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the landing table from ``--zone`` if given, otherwise from the catalog table ``--table``."""
    return (
        require_existing_zone(spark, args).raw.read()
        if args.zone
        else scan_raw(spark, args.table)
    )


def with_evolved_schema(
    spark: SparkSession, zone: LandingZone, table_name: str
) -> LandingZone:
    """Return the zone, using the catalog's evolved schema if its landing table is registered as ``table_name``."""
    if (
        not spark.catalog.tableExists(table_name)
        or spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        return zone
    table = named_table(spark, table_name)
    return (
        replace(zone, raw=table)
        if Folder(spark, table.path) == Folder(spark, zone.raw.path)
        else zone
    )


def load_configured_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the configured cities from the Parquet table at ``--cities``."""
    return spark.read.schema(CITIES_SCHEMA).parquet(require_option(args, "cities"))
