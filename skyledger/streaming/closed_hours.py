"""Immutable hourly aggregates for consumers that cannot handle updates.

Spark's built-in watermark would silently drop late rows and advance with every micro-batch, even though backlog
files are not in event-time order. Instead, micro-batches only update a table of open hours, which are finalized
once the backlog is drained. Every row is counted in a closed or open hour, or is quarantined.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.exact import EXACT_SUM, mean_from_sum
from skyledger.functions.times import HOUR, add_seconds, epoch_hour
from skyledger.operators.scaling.joins import filter_by_keys
from skyledger.operators.views import (
    city_hour_keys,
    merge_temperature_totals,
    temperature_totals,
)
from skyledger.schemas import (
    DOUBLE,
    LONG,
    RAW_WEATHER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.tables import AppendTable, KeyedTable
from skyledger.streaming.runner import BacklogJob, Progress
from skyledger.workspace import cached

ALLOWED_LATENESS_HOURS = 2

CLOSED_HOURS_SCHEMA = build_schema(
    city=STRING,
    hour=TIMESTAMP,
    readings=LONG,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
)
OPEN_HOURS_SCHEMA = build_schema(
    city=STRING,
    hour=TIMESTAMP,
    readings=LONG,
    total=EXACT_SUM,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
)


@dataclass(frozen=True)
class ClosedHourTables:
    """Tables for finalized hours, open hours, quarantined rows and the watermark (the first open hour)."""

    hours: AppendTable
    open_hours: KeyedTable
    set_aside: AppendTable
    border: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "ClosedHourTables":
        return cls(
            hours=AppendTable(spark, f"{root}/hours", CLOSED_HOURS_SCHEMA),
            open_hours=KeyedTable(
                spark, f"{root}/open_hours", OPEN_HOURS_SCHEMA, ["city", "hour"]
            ),
            set_aside=AppendTable(spark, f"{root}/set_aside", RAW_WEATHER_SCHEMA),
            border=KeyedTable(
                spark, f"{root}/border", build_schema(first_open=LONG), ["first_open"]
            ),
        )

    def read(self) -> DataFrame:
        """Read the finalized hourly aggregates."""
        return self.hours.read()

    def first_open(self) -> int | None:
        """Return the watermark in hours since the epoch, or None if unset. All earlier hours are closed."""
        return (
            self.border.read().first().first_open if self.border.last_load() else None
        )


def stream_closed_hours(
    raw: DataFrame,
    tables: ClosedHourTables,
    progress: Progress,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
) -> BacklogJob:
    """Append each finalized city-hour once and evict it from state. Quarantine rows that are not on time.

    A row is on time if it has a city, its event time is within ``lateness_hours`` before its processing time, and its
    hour is still open. Future-dated rows therefore cannot close hours, and replayed rows cannot change finalized ones.
    """
    event_time = F.col("api_timestamp")
    processing_time = F.col("processing_timestamp")
    is_valid = F.col("city").isNotNull() & event_time.between(
        add_seconds(processing_time, -lateness_hours * HOUR), processing_time
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if tables.open_hours.has(load_id):
            return
        is_closed = (epoch_hour(event_time) < F.lit(tables.first_open())).eqNullSafe(
            True
        )
        is_on_time = is_valid.eqNullSafe(True) & ~is_closed
        tables.set_aside.append(batch_df.filter(~is_on_time), load_id)
        with cached(
            batch_df.filter(is_on_time)
            .groupBy(*city_hour_keys())
            .agg(*temperature_totals())
        ) as batch_totals_df:
            combined_df = batch_totals_df.unionByName(
                filter_by_keys(
                    tables.open_hours.read(), batch_totals_df, ["city", "hour"]
                )
            )
            tables.open_hours.upsert(
                combined_df.groupBy("city", "hour").agg(*merge_temperature_totals()),
                load_id,
            )

    return BacklogJob(
        raw, process_batch, lambda: _close_hours(tables, lateness_hours), progress
    )


def _close_hours(tables: ClosedHourTables, lateness_hours: int) -> None:
    """Advance the watermark and finalize hours that ended at least ``lateness_hours`` before the latest on-time row."""
    previous_watermark = tables.first_open()
    if previous_watermark is not None:
        _finalize_closed_hours(tables, previous_watermark)
    watermark_df = tables.open_hours.read().agg(
        (epoch_hour(F.max("hour")) - lateness_hours).alias("first_open")
    )
    watermark = watermark_df.first().first_open
    if watermark is not None and (
        previous_watermark is None or watermark > previous_watermark
    ):
        tables.border.replace(watermark_df, f"before-{watermark}")
        _finalize_closed_hours(tables, watermark)


def _finalize_closed_hours(tables: ClosedHourTables, watermark: int) -> None:
    """Emit and evict hours before ``watermark``. Each write is idempotent, so this also resumes an interrupted run."""
    closed_df = tables.open_hours.read().filter(epoch_hour(F.col("hour")) < watermark)
    load_id = f"before-{watermark}"
    tables.hours.append(
        closed_df.withColumn(
            "avg_temp", mean_from_sum(F.col("total"), F.col("readings"))
        ),
        load_id,
    )
    tables.open_hours.remove(closed_df, load_id)
