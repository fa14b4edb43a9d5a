"""Wind alerts: raised when a city's wind turns strong, cleared when it drops to a light breeze.

A stateful function keyed by city would route all messages for a hot key through one task. Only the first
message in each run of strong or light winds can change the alert state, so runs are detected in parallel instead.

Micro-batches are limited by size, so messages can be out of order across partitions. Signals are therefore buffered
in a table until no earlier message can arrive: every partition's watermark has passed them, or the backlog is drained.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.categories import (
    MODERATE_WIND_THRESHOLD,
    STRONG_WIND_THRESHOLD,
)
from skyledger.operators.messages import get_accepted_messages, decode_messages
from skyledger.operators.scaling.partitioning import spread
from skyledger.operators.scaling.runs import find_runs
from skyledger.schemas import (
    DOUBLE,
    LONG,
    PARTITION_OFFSET_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.tables import AppendTable, KeyedTable
from skyledger.streaming.runner import BacklogJob, Progress

RAISED = "raised"
CLEARED = "cleared"
ALERT_EVENTS_SCHEMA = build_schema(
    PARTITION_OFFSET_SCHEMA,
    city=STRING,
    broker_timestamp=TIMESTAMP,
    wind_speed=DOUBLE,
    event=STRING,
)

_PARTITION_WATERMARKS_SCHEMA = build_schema(topic_partition=LONG, at=TIMESTAMP)


@dataclass(frozen=True)
class AlertTables:
    """Tables for the alert event log, the event that raised each open alert, and the job's internal state."""

    events: AppendTable
    open_alerts: KeyedTable
    waiting: KeyedTable
    due: KeyedTable
    reached: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "AlertTables":
        return cls(
            events=AppendTable(spark, f"{root}/events", ALERT_EVENTS_SCHEMA),
            open_alerts=KeyedTable(
                spark, f"{root}/open_alerts", ALERT_EVENTS_SCHEMA, ["city"]
            ),
            waiting=KeyedTable(
                spark,
                f"{root}/waiting",
                ALERT_EVENTS_SCHEMA,
                PARTITION_OFFSET_SCHEMA.names,
            ),
            due=KeyedTable(
                spark, f"{root}/due", ALERT_EVENTS_SCHEMA, PARTITION_OFFSET_SCHEMA.names
            ),
            reached=KeyedTable(
                spark,
                f"{root}/reached",
                _PARTITION_WATERMARKS_SCHEMA,
                ["topic_partition"],
            ),
        )

    def read(self) -> DataFrame:
        """Read the alert event log."""
        return self.events.read()


def stream_wind_alerts(
    messages: DataFrame,
    tables: AlertTables,
    progress: Progress,
    raise_from: float = STRONG_WIND_THRESHOLD,
    clear_below: float = MODERATE_WIND_THRESHOLD,
    partitions: int | None = None,
) -> BacklogJob:
    """Append an event for each message that raises or clears its city's alert, in arrival order.

    Buffered signals are processed whenever the backlog is drained. If the partition count ``partitions`` is given,
    each micro-batch also processes signals older than the minimum partition watermark, so a long backlog does not
    delay alerts. This requires each partition to be read in timestamp order.
    """
    wind_speed = F.col("wind_speed")
    event_type = F.when(wind_speed >= raise_from, RAISED).when(
        wind_speed < clear_below, CLEARED
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        accepted_df = get_accepted_messages(decode_messages(spread(batch_df)))
        tables.waiting.upsert(
            accepted_df.withColumn("event", event_type).dropna(
                subset=["city", "event"]
            ),
            load_id,
        )
        if partitions:
            tables.reached.upsert(
                batch_df.groupBy("topic_partition").agg(
                    F.max("broker_timestamp").alias("at")
                ),
                load_id,
            )
            partitions_seen, watermark_micros = (
                tables.reached.read()
                .agg(F.count("*"), F.unix_micros(F.min("at")))
                .first()
            )
            if partitions_seen >= partitions:
                process_alert_signals(
                    tables, F.unix_micros("broker_timestamp") < watermark_micros
                )

    return BacklogJob(
        messages, process_batch, lambda: process_alert_signals(tables), progress
    )


def process_alert_signals(tables: AlertTables, is_due: Column | None = None) -> None:
    """Emit events in arrival order for buffered signals matching ``is_due`` (default: all) and update open alerts."""
    _apply_due_signals(tables)
    signals = tables.waiting.read().filter(F.lit(True) if is_due is None else is_due)
    if not signals.isEmpty():
        tables.due.replace(signals, f"decision-{uuid.uuid4().hex}")
        _apply_due_signals(tables)


def _apply_due_signals(tables: AlertTables) -> None:
    """Apply the staged signals. Each write is idempotent per load id, so this also resumes an interrupted run."""
    load_id = tables.due.last_load()
    if load_id is None or tables.waiting.has(load_id):
        return
    tables.events.append(
        _find_state_changes(tables.due.read(), tables.open_alerts.read()), load_id
    )
    latest_event = F.max_by(
        F.struct(*ALERT_EVENTS_SCHEMA.names),
        F.struct("broker_timestamp", *PARTITION_OFFSET_SCHEMA.names),
    )
    latest_events_df = (
        tables.events.read_load(load_id)
        .groupBy("city")
        .agg(latest_event.alias("last"))
        .select("last.*")
    )
    tables.open_alerts.upsert(
        latest_events_df, load_id, remove_where=F.col("event") == CLEARED
    )
    tables.waiting.remove(tables.due.read(), load_id)


def _find_state_changes(signals: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Return the signals that change their city's alert state.

    Each city's current state is added with a null timestamp, so it sorts first and suppresses signals that repeat it.
    """
    current_state_df = (
        signals.select("city")
        .distinct()
        .join(open_alerts.select("city", "event"), "city", "left")
    )
    history_df = signals.unionByName(
        current_state_df.fillna({"event": CLEARED}), allowMissingColumns=True
    )
    is_new_signal = F.col("broker_timestamp").isNotNull()
    return find_runs(
        history_df,
        ["city"],
        "broker_timestamp",
        "event",
        then_by=PARTITION_OFFSET_SCHEMA.names,
        keep=is_new_signal,
    )
