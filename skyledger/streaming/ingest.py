"""Consumer that validates topic messages and appends them to the landing table exactly once."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.loading import DEFAULT_GROUP, append_raw
from skyledger.operators.messages import with_processing_timestamp
from skyledger.operators.offsets import get_committed_offsets
from skyledger.operators.views import refresh_views, register_views
from skyledger.sources.landing import LandingZone
from skyledger.sources.topics import PartitionOffsets, Topic
from skyledger.streaming.runner import Progress, write_loads


def stream_ingest(
    messages: DataFrame,
    landing_zone: LandingZone,
    progress: Progress,
    *,
    clock: Column | None = None,
    naive_tz: str = "UTC",
    group_id: str = DEFAULT_GROUP,
    after_load: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Ingest a message stream without dropping late messages or failing on invalid ones.

    Valid messages are timestamped with ``clock``, which defaults to the batch start time. Invalid messages
    go to the dead-letter table. If a write fails, the query stops and the batch is replayed on restart.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # Spark checkpoints the batch start time with its offsets, so a replayed batch keeps the same date.
        timestamp_options = {
            "clock": F.col("processing_timestamp"),
            "by_day": clock is None,
        }
        append_raw(
            batch_df,
            landing_zone,
            load_id,
            naive_tz=naive_tz,
            group_id=group_id,
            **timestamp_options,
        )
        if after_load:
            after_load()

    return write_loads(
        with_processing_timestamp(messages, clock), write_batch, progress
    )


def stream_live_views(
    messages: DataFrame, zone: LandingZone, progress: Progress, naive_tz: str = "UTC"
) -> StreamingQuery:
    """Register the five views, then ingest a message stream and refresh them after each batch."""
    register_views(zone.raw.read())
    return stream_ingest(
        messages,
        zone,
        progress,
        naive_tz=naive_tz,
        after_load=lambda: refresh_views(zone.raw.spark),
    )


def saved_positions(commits: DataFrame, group_id: str) -> PartitionOffsets:
    """Return a consumer group's committed offset for each partition that has one."""
    group_offsets = get_committed_offsets(commits.filter(F.col("group_id") == group_id))
    return {row.topic_partition: row.next_offset for row in group_offsets.collect()}


def stream_from_committed_offsets(
    topic: Topic,
    commits: DataFrame | None,
    group_id: str,
    landing_zone: LandingZone,
    progress: Progress,
    batch_size: int | None = None,
    naive_tz: str = "UTC",
) -> StreamingQuery:
    """Resume from a consumer group's committed offsets, or the earliest offset for partitions without one.

    Each group has its own checkpoint directory, and its new offsets are recorded in the ledger.
    """
    messages = topic.subscribe_messages(
        batch_size, None if commits is None else saved_positions(commits, group_id)
    )
    group_progress = progress.below(
        f"group-{quote(group_id, safe='').replace('%', '+')}"
    )
    return stream_ingest(
        messages, landing_zone, group_progress, naive_tz=naive_tz, group_id=group_id
    )
