"""``python -m skyledger.llm <job> --input ... --output ...``: run an operator on a Parquet table and write a new one."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language_id, sharding, url_filter
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import mix_sources
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.pii import find_personal_data
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.session import build_session, configure_shuffle_partitions
from skyledger.sources.folders import Folder


def _filter_urls(
    pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    patterns_by_verdict = {url_filter.BLOCK: block, url_filter.ALLOW: allow}
    parsed = [
        (pattern.partition("/"), verdict)
        for verdict, patterns in patterns_by_verdict.items()
        for pattern in patterns
    ]
    rules = [
        url_filter.Rule(host, slash + path, verdict)
        for (host, slash, path), verdict in parsed
    ]
    return url_filter.filter_urls(pages, rules, url_filter.has_suspect_host("url"))


def _identify_language(
    documents: DataFrame, labelled: DataFrame | None = None
) -> DataFrame:
    model = language_id.train_language_model(
        documents if labelled is None else labelled
    )
    return language_id.identify_language(documents, model)


def _parse_weights(text: str) -> dict[str, float]:
    return {
        source: float(weight)
        for source, _, weight in (entry.rpartition("=") for entry in text.split(","))
    }


_TABLE_OPTION = {"metavar": "TABLE"}
_RULE_OPTION = {"action": "append", "metavar": "HOST/PATH"}

# Job name -> (function, help text, options). Options become keyword arguments; omitted ones use the function's defaults.
_JOBS = {
    "filter-urls": (
        _filter_urls,
        "add a verdict on each url",
        {"allow": _RULE_OPTION, "block": _RULE_OPTION},
    ),
    "identify-language": (
        _identify_language,
        "add each text's language",
        {"labelled": _TABLE_OPTION},
    ),
    "drop-near-duplicates": (
        drop_near_duplicates,
        "keep one document of each group of near duplicates",
        {"shingle_words": {"type": int}, "max_distance": {"type": int}},
    ),
    "remove-repeats": (
        remove_repeats,
        "add each text without its repeated passages",
        {"min_length": {"type": int}},
    ),
    "decontaminate": (
        decontaminate,
        "remove benchmark passages, or the documents that hold them",
        {
            "benchmark": _TABLE_OPTION | {"required": True},
            "remove": {"choices": ["documents", "spans"]},
        },
    ),
    "find-personal-data": (
        find_personal_data,
        "add spans and a redacted text",
        {"threshold": {"type": float}},
    ),
    "scan-licenses": (
        scan_licenses,
        "add each file's licence",
        {"min_similarity": {"type": float}},
    ),
    "search": (
        nearest_neighbours,
        "list the vectors with the largest inner products",
        {
            "queries": _TABLE_OPTION | {"required": True},
            "k": {"type": int},
            "recall": {"type": float},
        },
    ),
    "mix": (
        mix_sources,
        "repeat and drop documents so that sources reach their weights",
        {
            "weights": {
                "type": _parse_weights,
                "required": True,
                "metavar": "SOURCE=WEIGHT,...",
            },
            "seed": {"type": int},
        },
    ),
    "shard": (
        sharding.assign_shards,
        "write a folder for each shard, and show what each holds",
        {
            "dimensions": {"nargs": "+", "required": True},
            "shards": {"type": int, "required": True},
            "weight": {},
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, (_, summary, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    args = vars(parser.parse_args(argv))
    (operator, _, options), input_path, output_path = (
        _JOBS[args.pop("job")],
        args.pop("input"),
        args.pop("output"),
    )

    spark = SparkSession.getActiveSession() or build_session()
    configure_shuffle_partitions(spark, Folder(spark, input_path).size_in_bytes())
    tables = {
        name: spark.read.parquet(path)
        for name, path in args.items()
        if _TABLE_OPTION.items() <= options[name].items()
    }
    result_df = operator(spark.read.parquet(input_path), **args | tables)
    if operator is sharding.assign_shards:
        sharding.write_shards(result_df, args["dimensions"], output_path).orderBy(
            "shard"
        ).show(truncate=False)
    else:
        result_df.write.parquet(output_path)


if __name__ == "__main__":
    main()
