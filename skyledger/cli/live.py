"""Commands that run streaming jobs and read their result tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.options import Command, require_option, progress_from_args
from skyledger.sources.file_streams import stream_files
from skyledger.sources.landing import LandingZone
from skyledger.sources.response_files import scan_responses
from skyledger.sources.topics import open_topic
from skyledger.streaming.live_jobs import LIVE_JOBS, MESSAGES, RESPONSES


def _read_table_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if name == RESPONSES:
        return scan_responses(spark, require_option(args, "responses"), streaming=True)
    if name == MESSAGES:
        return open_topic(spark, require_option(args, "topic")).subscribe_messages(
            args.batch_size
        )
    table = LandingZone.at(spark, require_option(args, "zone")).raw
    return stream_files(spark, table.path, table.schema)


def _run_live_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a result table from the topic, API responses or landing table."""
    job = LIVE_JOBS[args.name]
    job.run(
        [_read_table_stream(spark, args, name) for name in job.inputs],
        args.target,
        progress_from_args(args),
    )


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the result table of a running or stopped streaming job."""
    return LIVE_JOBS[args.name].output(spark, args.target).read()


COMMANDS = (
    Command(
        "live",
        _run_live_job,
        "--target --progress",
        "--topic --responses --zone --drain --interval --batch-size",
        choices=list(LIVE_JOBS),
    ),
    Command("show", _show, "--target", "--output", choices=list(LIVE_JOBS)),
)
