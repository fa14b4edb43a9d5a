"""Export and restore jobs over a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.jobs import end_to_end, exports, recovery
from skyledger.operators import export_lines
from skyledger.operators.reconciliation import compare_row_counts
from skyledger.plans.sandbox import create_catalog_table, create_isolated_session
from skyledger.schemas import API_RESPONSES_SCHEMA, RAW_WEATHER_SCHEMA
from skyledger.sources import csv_files
from skyledger.sources.dataset import read_table_parallel, read_table, table_path
from skyledger.sources.file_streams import stream_files
from skyledger.sources.landing import LandingZone
from skyledger.workspace import new_scratch_path

LATEST_ROWS_SQL = f"SELECT * FROM {{table}} ORDER BY ingestion_timestamp DESC, {', '.join(RAW_WEATHER_SCHEMA.names)} LIMIT 10"


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing table as CSV and read it back."""
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_csv(
        read_table_parallel(spark, data_dir, "raw_weather"), export_dir
    )
    return csv_files.read_csv(spark, export_dir, RAW_WEATHER_SCHEMA)


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing table and its five views, and list what was written."""
    return exports.export_all(
        read_table(spark, data_dir, "raw_weather"), new_scratch_path(spark, "exports")
    )


def export_named_table(
    spark: SparkSession, data_dir: str, statement: str = LATEST_ROWS_SQL
) -> DataFrame:
    """From an isolated session, export a catalog table by name and a ``statement`` on ``{table}``; read both back."""
    table_name = create_catalog_table(
        read_table_parallel(spark, data_dir, "raw_weather")
    ).catalog_name
    export_session = create_isolated_session(spark)
    export_dir = new_scratch_path(spark, "named-exports")
    exported = {
        "table": exports.export_catalog_table(
            export_session, table_name, f"{export_dir}/table"
        ),
        "query": exports.export_statement(
            export_session,
            statement.replace("{table}", table_name),
            f"{export_dir}/query",
        ),
    }
    read_back = (
        csv_files.read_csv(spark, f"{export_dir}/{label}", df.schema).select(
            F.lit(label).alias("export_name"), "*"
        )
        for label, df in exported.items()
    )
    return DataFrame.unionByName(*read_back, allowMissingColumns=True)


def cap_rows(
    spark: SparkSession,
    data_dir: str,
    row_limits: Sequence[int] = (1_000_000_000, 1_000),
) -> DataFrame:
    """Export the landing table with each row limit and report whether the output was truncated."""
    raw = read_table(spark, data_dir, "raw_weather")
    reports = [
        exports.export_with_limit(raw, new_scratch_path(spark, "capped-export"), limit)
        for limit in row_limits
    ]
    return reduce(DataFrame.unionByName, reports)


def read_exported_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a previous export's lines into typed rows and quarantine the malformed ones."""
    return recovery.read_exported_csv(
        read_table_parallel(spark, data_dir, "export_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file of a previous export before it is used for a restore."""
    return export_lines.export_file_audit(
        export_lines.parse_export_lines(
            read_table_parallel(spark, data_dir, "export_lines")
        )
    )


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a previous export into the historical data and count rows per processing day before and after."""
    root = new_scratch_path(spark, "restore")
    table = LandingZone.at(spark, root).raw
    table.append(read_table(spark, data_dir, "raw_weather"), "history")
    inserted = recovery.restore_from_export(
        read_table_parallel(spark, data_dir, "export_lines"),
        table,
        f"{root}/quarantine",
    )
    day = utc_day(F.col("processing_timestamp")).alias("day")
    return compare_row_counts(
        table.read().select(day), inserted.select(day), ["day"]
    ).select(
        "day",
        (F.col("left_count") - F.col("right_count")).alias("rows_before"),
        F.col("right_count").alias("rows_inserted"),
        F.col("left_count").alias("rows_after"),
    )


def responses_to_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the API responses and read back the exported city ranking."""
    root = new_scratch_path(spark, "system")
    responses = stream_files(
        spark, table_path(data_dir, "api_responses"), API_RESPONSES_SCHEMA
    )
    end_to_end.run_end_to_end(responses, root, f"{root}/exports")
    view_name = "city_temperature_ranking"
    return csv_files.read_csv(
        spark, f"{root}/exports/{view_name}", spark.table(view_name).schema
    )
