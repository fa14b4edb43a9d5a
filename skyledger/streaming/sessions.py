"""Sessionize each city's feed into periods of continuous activity.

Spark's session windows either drop late rows or rewrite every session after each batch. Here the
session table holds the state, and a batch rewrites only the sessions that it extends or merges.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import HOUR, add_seconds, floor_time, seconds_between
from skyledger.operators.reconciliation import get_time_bounds
from skyledger.operators.scaling.joins import filter_by_keys
from skyledger.schemas import LONG, STRING, TIMESTAMP, build_schema
from skyledger.sources.tables import KeyedTable
from skyledger.streaming.runner import Progress, write_loads
from skyledger.workspace import cached

FEED_SESSIONS = build_schema(
    city=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, readings=LONG
)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that ``stream_feed_sessions`` maintains."""
    return KeyedTable(spark, path, FEED_SESSIONS, ["city", "started_at"])


def stream_feed_sessions(
    raw: DataFrame, sessions: KeyedTable, progress: Progress, gap_seconds: int = HOUR
) -> StreamingQuery:
    """Maintain each city's sessions of fetches at most ``gap_seconds`` apart. Late rows are never dropped."""

    def upsert_sessions(batch_df: DataFrame, load_id: str) -> None:
        if sessions.has(load_id):
            return
        # Rows in the same gap-sized time bucket always share a session, so pre-aggregate by city and bucket.
        partials = batch_df.groupBy(
            "city", floor_time(F.col("ingestion_timestamp"), gap_seconds)
        ).agg(
            F.min("ingestion_timestamp").alias("started_at"),
            F.max("ingestion_timestamp").alias("ended_at"),
            F.count("*").alias("readings"),
        )
        with cached(partials.select(*FEED_SESSIONS.names)) as new:
            # A session's end time never decreases, so this filter can prune files before versions are merged.
            may_merge = F.col("ended_at") >= add_seconds(
                get_time_bounds(new, "started_at")[0], -gap_seconds
            )
            existing = filter_by_keys(sessions.read(lasting=may_merge), new, ["city"])
            sessions.upsert(
                _compute_session_changes(new, existing, gap_seconds),
                load_id,
                remove_where=F.col("joined"),
            )

    return write_loads(
        raw.select("city", "ingestion_timestamp").dropna(), upsert_sessions, progress
    )


def _compute_session_changes(
    new: DataFrame, existing: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions that ``new`` creates or updates, plus existing ones merged into another (flagged ``joined``)."""
    city_window = Window.partitionBy("city").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        seconds_between(prev_max_end, F.col("started_at")) > gap_seconds, F.lit(True)
    )
    session_window = Window.partitionBy("city", "session")
    return (
        new.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .withColumn("opens", is_session_start)
        .withColumn(
            "session",
            F.count_if("opens").over(
                city_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "touched": F.max("is_new").over(session_window),
                "ended_at": F.max("ended_at").over(session_window),
                "readings": F.sum("readings").over(session_window),
            }
        )
        .filter(F.col("touched") & (F.col("opens") | ~F.col("is_new")))
        .select(*FEED_SESSIONS.names, (~F.col("opens")).alias("joined"))
    )
