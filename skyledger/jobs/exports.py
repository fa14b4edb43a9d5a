"""Export the landing table and its views as CSV, and verify the output."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.subtotals import (
    aggregate_city_partials,
    build_city_views,
    aggregate_hourly_partials,
    build_hourly_views,
)
from skyledger.operators.views import RAW_VIEW, VIEWS
from skyledger.sources.csv_files import (
    MICROSECONDS_FORMAT,
    SECONDS_FORMAT,
    export_csv,
    read_csv,
    read_header,
    write_csv,
)
from skyledger.sources.folders import replacing
from skyledger.workspace import materialize, side_by_side

_SUMMARY_VIEW = "weather_condition_summary"


def export_all(raw_df: DataFrame, root: str, max_rows: int | None = None) -> DataFrame:
    """Export the table and its five views to one directory per relation, overwriting previous exports.

    The table is scanned three times. A DataFrame's file listing is fixed at creation, so all six exports reflect the
    same snapshot even during a concurrent load. No directory is replaced until all six are written and read back.
    Returns a manifest with the ``header``, ``row_count`` and ``file_count`` of each ``relation``. If ``max_rows``
    is set, it also includes ``source_rows`` and a ``truncated`` flag.
    """
    spark = raw_df.sparkSession

    def build_views_from_partials() -> dict[str, DataFrame]:
        hourly_df = materialize(aggregate_hourly_partials(raw_df))
        return build_hourly_views(hourly_df) | build_city_views(
            materialize(aggregate_city_partials(hourly_df))
        )

    builders = (
        lambda: {RAW_VIEW: raw_df},
        lambda: {_SUMMARY_VIEW: VIEWS[_SUMMARY_VIEW](raw_df)},
        build_views_from_partials,
    )
    with ExitStack() as stack:
        staging_paths = {
            name: stack.enter_context(replacing(spark, f"{root}/{name}"))
            for name in (RAW_VIEW, *VIEWS)
        }

        def export(builder: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
            relations = builder()
            side_by_side(
                spark,
                lambda name: _export_relation(
                    name, relations[name], staging_paths[name], max_rows
                ),
                relations,
            )
            return relations

        exported = {
            name: df
            for relations in side_by_side(spark, export, builders)
            for name, df in relations.items()
        }
        manifest = _build_manifest(spark, exported, staging_paths, max_rows)
    return spark.createDataFrame(pa.Table.from_pylist(manifest))


def _export_relation(name: str, df: DataFrame, path: str, max_rows: int | None) -> None:
    write_csv(
        df, path, max_rows, SECONDS_FORMAT if name in VIEWS else MICROSECONDS_FORMAT
    )


def _build_manifest(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    max_rows: int | None,
) -> list[dict]:
    """Build a manifest entry per relation by reading its files back. A single query counts all exported rows."""
    exported_dfs = {
        name: read_csv(spark, paths[name], df.schema) for name, df in relations.items()
    }
    count_dfs = (df.agg(F.lit(name), F.count("*")) for name, df in exported_dfs.items())
    row_counts = dict(reduce(DataFrame.union, count_dfs).collect())

    def build_entry(name: str) -> dict:
        entry = {
            "relation": name,
            "header": read_header(spark, paths[name]),
            "row_count": row_counts[name],
            "file_count": len(exported_dfs[name].inputFiles()),
        }
        if max_rows is None:
            return entry
        source_rows = relations[name].count()
        return entry | {
            "source_rows": source_rows,
            "truncated": source_rows > entry["row_count"],
        }

    return side_by_side(spark, build_entry, relations)


def export_catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Export the catalog table or view ``name``, including all committed loads, and read it back.

    An unknown name fails before anything is written.
    """
    spark.catalog.refreshTable(name)
    return _export_and_read(spark.table(name), path)


def export_statement(spark: SparkSession, statement: str, path: str) -> DataFrame:
    """Export the result of an SQL query, and read it back."""
    return _export_and_read(spark.sql(statement), path)


def _export_and_read(df: DataFrame, path: str) -> DataFrame:
    export_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def export_with_limit(df: DataFrame, path: str, max_rows: int) -> DataFrame:
    """Export at most ``max_rows`` rows, and return a summary row showing whether the export was truncated."""
    export_csv(df, path, max_rows)
    exported_count_df = read_csv(df.sparkSession, path, df.schema).agg(F.count("*"))
    return df.agg(F.count("*").alias("source_rows")).select(
        F.lit(max_rows).cast("long").alias("max_rows"),
        "source_rows",
        exported_count_df.scalar().alias("exported_rows"),
        (F.col("source_rows") > max_rows).alias("truncated"),
    )
