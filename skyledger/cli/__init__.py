"""Command-line interface: ``python -m skyledger <command> ...``, run directly or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.cli import analysis, live, loading, models
from skyledger.cli.options import OPTIONS
from skyledger.session import build_session

COMMANDS = (*loading.COMMANDS, *analysis.COMMANDS, *live.COMMANDS, *models.COMMANDS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather-feed ingestion and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run, output=None)
        if command.choices:
            subparser.add_argument(
                "name",
                choices=command.choices,
                metavar="name",
                help="one of: %(choices)s",
            )
        for option in command.required.split():
            subparser.add_argument(option, required=True, **OPTIONS[option])
        for option in command.optional.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
