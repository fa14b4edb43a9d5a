"""Load messages into the landing zone. The streaming loader calls ``append_raw`` once per micro-batch."""

import uuid
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.operators.messages import (
    get_accepted_messages,
    decode_messages,
    find_incomplete_records,
    optional_number,
    get_rejected_messages,
    with_processing_timestamp,
)
from skyledger.operators.scaling.partitioning import spread
from skyledger.schemas import RAW_WEATHER_WITH_OFFSETS_SCHEMA
from skyledger.sources.landing import LandingZone
from skyledger.workspace import cached, side_by_side

DEFAULT_GROUP = "table_loader"

# Columns retained for each message during a load. Any other landing table column is a numeric field added by schema evolution.
WORKING_COLUMNS = (*RAW_WEATHER_WITH_OFFSETS_SCHEMA.names, "reason", "missing", "value")


def append_raw(
    messages: DataFrame,
    zone: LandingZone,
    load_id: str | None = None,
    *,
    clock: Column | None = None,
    naive_tz: str = "UTC",
    group_id: str = DEFAULT_GROUP,
    by_day: bool = False,
) -> None:
    """Validate messages and append them to the relevant landing zone tables, without deduplication.

    Writes are idempotent per table and ``load_id``, so retrying after any failure completes the load. Without
    a ``load_id``, every call appends. The ledger is written last, so it lists only completed loads.
    ``by_day`` partitions the load by the date of ``clock``, which must then be constant across rows and retries.
    """
    spark, load_id = messages.sparkSession, load_id or f"dump-{uuid.uuid4().hex}"
    audit_columns = {
        "group_id": F.lit(group_id),
        "load_id": F.lit(load_id),
        "committed_at": F.current_timestamp(),
    }
    extra_columns = [
        name for name in zone.raw.schema.names if name not in WORKING_COLUMNS
    ]
    with cached(
        _decode_and_validate(spread(messages), clock, naive_tz, extra_columns)
    ) as validated_df:
        partition_stats = _compute_partition_stats(validated_df).toArrow()
        rejected_count, incomplete_count = (
            pc.sum(partition_stats[name]).as_py() for name in ("rejected", "incomplete")
        )
        processed_on = pc.max(partition_stats["processed_on"]).as_py()
        target = zone.of_day(processed_on) if by_day and processed_on else zone
        writes = [(target.raw, get_accepted_messages(validated_df))]
        if rejected_count:
            writes.append(
                (
                    target.dead_letters,
                    get_rejected_messages(validated_df).hint("rebalance"),
                )
            )
        if incomplete_count:
            writes.append(
                (
                    target.incomplete,
                    find_incomplete_records(validated_df).hint("rebalance"),
                )
            )
        side_by_side(spark, lambda write: write[0].append(write[1], load_id), writes)
        target.ledger.append(
            spark.createDataFrame(partition_stats)
            .coalesce(1)
            .withColumns(audit_columns),
            load_id,
        )


def _decode_and_validate(
    messages: DataFrame,
    clock: Column | None,
    naive_tz: str,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Decode, validate and timestamp messages, retaining the raw payload only for rejected ones."""
    decoded_df = with_processing_timestamp(decode_messages(messages, naive_tz), clock)
    pruned_df = decoded_df.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    return pruned_df.select(
        *WORKING_COLUMNS, *(optional_number(name).alias(name) for name in extra_columns)
    )


def _compute_partition_stats(validated_df: DataFrame) -> DataFrame:
    """Return one row per topic partition with the ledger metrics and the statistics used to route writes."""
    return validated_df.groupBy("topic_partition").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.count("reason").alias("rejected"),
        (F.max("topic_offset") + 1).alias("next_offset"),
        F.count_if(F.size("missing") > 0).alias("incomplete"),
        utc_day(F.max("processing_timestamp")).alias("processed_on"),
    )


def get_partition_totals(zone: LandingZone) -> DataFrame:
    """Aggregate the ledger by topic partition: messages read, rows written, rejects, and the next offset to read."""
    by_partition = zone.ledger.read().groupBy("topic_partition")
    return by_partition.agg(
        *_count_aggregates(), F.max("next_offset").alias("next_offset")
    )


def get_load_history(zone: LandingZone) -> DataFrame:
    """Aggregate the ledger by load: commit time, number of partitions read, and record counts."""
    by_load = zone.ledger.read().groupBy("group_id", "load_id", "committed_at")
    return by_load.agg(F.count("*").alias("partitions"), *_count_aggregates())


def _count_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("messages", "rows_written", "rejected")
    ]
