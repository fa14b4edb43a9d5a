"""Verify that each successful poll was delivered to the topic within the deadline.

A stream-stream outer join would fan out on duplicate responses and messages, and would not emit the
latest unmatched responses until newer input advanced its watermark. Instead, messages are counted
per poll, and every response always has a delivery status that later messages can update.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import MINUTE, seconds_between
from skyledger.operators.messages import decode_messages
from skyledger.operators.reconciliation import get_time_bounds
from skyledger.operators.responses import get_successful_responses
from skyledger.operators.scaling.joins import join_lookup, filter_by_keys
from skyledger.schemas import LONG, STRING, TIMESTAMP, build_schema
from skyledger.sources.tables import AppendTable, KeyedTable
from skyledger.streaming.runner import Progress, write_loads
from skyledger.workspace import cached

_POLL_KEY = ["city", "fetched_at"]

DELIVERY_COUNTS = build_schema(
    city=STRING, fetched_at=TIMESTAMP, deliveries=LONG, delivered_at=TIMESTAMP
)
DELIVERY_STATUSES = build_schema(build_schema(response_id=LONG), DELIVERY_COUNTS)
UNDELIVERED = build_schema(response_id=LONG, city=STRING, fetched_at=TIMESTAMP)


@dataclass(frozen=True)
class DeliveryTables:
    """Tables for each successful response's delivery status, undelivered responses and message counts per poll."""

    verdicts: KeyedTable
    undelivered: KeyedTable
    sightings: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "DeliveryTables":
        return cls(
            verdicts=KeyedTable(
                spark, f"{root}/verdicts", DELIVERY_STATUSES, UNDELIVERED.names
            ),
            undelivered=KeyedTable(
                spark, f"{root}/undelivered", UNDELIVERED, UNDELIVERED.names
            ),
            sightings=AppendTable(spark, f"{root}/sightings", DELIVERY_COUNTS),
        )

    def read(self) -> DataFrame:
        """Read the current delivery statuses."""
        return self.verdicts.read()


def stream_delivery_check(
    responses: DataFrame,
    messages: DataFrame,
    tables: DeliveryTables,
    progress: Progress,
    deadline_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Count the messages that match each successful response on city and fetch time.

    A message counts, valid or not, if it reached the broker within ``deadline_seconds`` of the fetch.
    Responses and messages may arrive in either order, any number of micro-batches apart.
    """
    polls_df = get_successful_responses(responses).select(*UNDELIVERED.names)
    latency_seconds = seconds_between(
        F.col("ingestion_timestamp"), F.col("broker_timestamp")
    )
    deliveries_df = (
        decode_messages(messages)
        .filter(
            F.col("city").isNotNull() & latency_seconds.between(0, deadline_seconds)
        )
        .select(
            "city", F.col("ingestion_timestamp").alias("fetched_at"), "broker_timestamp"
        )
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if not tables.verdicts.has(load_id):
            with cached(batch_df):
                _update_delivery_statuses(batch_df, tables, load_id)

    return write_loads(
        polls_df.unionByName(deliveries_df, allowMissingColumns=True),
        process_batch,
        progress,
    )


def _update_delivery_statuses(
    batch_df: DataFrame, tables: DeliveryTables, load_id: str
) -> None:
    """Append the batch's message counts, then recompute delivery statuses for every poll in the batch."""
    is_response = F.col("response_id").isNotNull()
    messages_by_poll = batch_df.filter(~is_response).groupBy(*_POLL_KEY)
    tables.sightings.append(
        messages_by_poll.agg(
            F.count("*").alias("deliveries"),
            F.min("broker_timestamp").alias("delivered_at"),
        ),
        load_id,
    )
    is_in_batch_range = F.col("fetched_at").between(
        *get_time_bounds(batch_df, "fetched_at")
    )
    existing_df = filter_by_keys(
        tables.verdicts.read().filter(is_in_batch_range),
        tables.sightings.read_load(load_id),
        _POLL_KEY,
    )
    affected_df = (
        batch_df.filter(is_response)
        .select(*UNDELIVERED.names)
        .unionByName(existing_df.select(*UNDELIVERED.names))
    )
    totals_df = (
        filter_by_keys(
            tables.sightings.read().filter(is_in_batch_range), batch_df, _POLL_KEY
        )
        .groupBy(*_POLL_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    with cached(totals_df), cached(
        join_lookup(affected_df.distinct(), totals_df, _POLL_KEY).fillna(
            {"deliveries": 0}
        )
    ) as statuses_df:
        tables.undelivered.upsert(
            statuses_df, load_id, remove_where=F.col("deliveries") > 0
        )
        tables.verdicts.upsert(statuses_df, load_id)
