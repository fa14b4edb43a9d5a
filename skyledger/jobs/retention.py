"""Archive expired rows from the landing table while preserving hourly aggregates over the full history."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.operators.subtotals import (
    HOURLY_PARTIALS_SCHEMA,
    aggregate_hourly_partials,
    merge_partials,
    with_means,
)
from skyledger.schemas import RAW_WEATHER_SCHEMA
from skyledger.sources.rewrites import rewrite_loads
from skyledger.sources.tables import AppendTable


@dataclass(frozen=True)
class Archive:
    """Tables holding expired rows and their partial aggregates by city and hour."""

    rows: AppendTable
    summary: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Archive":
        return cls(
            rows=AppendTable(spark, f"{root}/rows", RAW_WEATHER_SCHEMA),
            summary=AppendTable(spark, f"{root}/summary", HOURLY_PARTIALS_SCHEMA),
        )


def expire_history(table: AppendTable, archive: Archive, cutoff: datetime) -> None:
    """Move rows processed before ``cutoff`` to the archive. Loads with no expired rows are not rewritten.

    Rows are deleted only after they are archived and aggregated. Rerunning or resuming with the same
    cutoff neither loses nor duplicates data.
    """
    is_expired = F.col("processing_timestamp") < timestamp_literal(cutoff)

    def archive_expired(df: DataFrame, load_id: str) -> DataFrame:
        replace(archive.rows, schema=df.schema).append(df.filter(is_expired), load_id)
        archive.summary.append(
            aggregate_hourly_partials(archive.rows.read_load(load_id)), load_id
        )
        return df.filter(~is_expired.eqNullSafe(True))

    job_id = f"expiry-{cutoff.astimezone(UTC):%Y%m%dT%H%M%S.%f}Z"
    rewrite_loads(table, job_id, lambda df: df.filter(is_expired), archive_expired)


def get_hourly_history(table: AppendTable, archive: Archive) -> DataFrame:
    """Return hourly metrics per city across ``archived_rows`` and ``live_rows``, without scanning archived rows."""
    archived_df = archive.summary.read()
    live_df = aggregate_hourly_partials(table.read())
    combined_df = archived_df.withColumn(
        "archived_rows", F.col("readings")
    ).unionByName(
        live_df.withColumn("live_rows", F.col("readings")), allowMissingColumns=True
    )
    count_aggs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("archived_rows", "live_rows")
    ]
    hourly_df = with_means(
        combined_df.groupBy("city", "hour").agg(*count_aggs, *merge_partials())
    )
    metric_columns = (
        "avg_temp",
        "min_temp",
        "max_temp",
        "avg_humidity",
        "avg_wind_speed",
    )
    return hourly_df.select(
        "city", "hour", "archived_rows", "live_rows", *metric_columns
    )
