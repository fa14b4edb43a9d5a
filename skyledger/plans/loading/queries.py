"""Run the loading jobs on a data directory, each with its own output tables."""

import math
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.jobs import (
    evolution,
    loading,
    maintenance,
    recovery,
    retention,
    stored_views,
)
from skyledger.operators import cleaning
from skyledger.operators.messages import decode_messages, get_rejected_messages
from skyledger.operators.views import VIEWS
from skyledger.plans.sandbox import create_catalog_table, create_isolated_session
from skyledger.schemas import (
    API_RESPONSES_SCHEMA,
    OBSERVATION_SCHEMA,
    PARTITION_OFFSET_SCHEMA,
    RAW_WEATHER_WITH_OFFSETS_SCHEMA,
)
from skyledger.sources import landing
from skyledger.sources.dataset import read_table_parallel, read_table, table_path
from skyledger.sources.file_streams import replay_in_two_batches, stream_files
from skyledger.sources.landing import LandingZone
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import ingest, publish
from skyledger.streaming.runner import Progress, await_queries
from skyledger.workspace import materialize, new_scratch_path, write_table

LOAD_TIMESTAMP = datetime(2025, 10, 28, tzinfo=UTC)
FIRST_RUN_CUTOFF = datetime(2025, 10, 26, 12, tzinfo=UTC)
SECOND_LOAD_FROM = datetime(2025, 10, 25, tzinfo=UTC)
LAST_DAY, END_OF_HISTORY = datetime(2025, 10, 26, tzinfo=UTC), datetime(
    2025, 10, 27, tzinfo=UTC
)
FIRST_CUTOFF, SECOND_CUTOFF = datetime(2025, 10, 23, tzinfo=UTC), datetime(
    2025, 10, 25, tzinfo=UTC
)

_VIEW_COLUMNS = (
    "view_name city hour weather_main weather_description avg_temp min_temp max_temp temp_range rank_hottest "
    "occurrence_count percentage avg_wind_speed max_wind_speed wind_category avg_humidity humidity_category"
).split()


def _create_landing_zone(
    spark: SparkSession, label: str
) -> tuple[LandingZone, Progress]:
    root = new_scratch_path(spark, label)
    return LandingZone.at(spark, root), Progress(f"{root}/progress", drain=True)


def _create_zone_with_history(
    spark: SparkSession, data_dir: str, label: str
) -> LandingZone:
    zone = LandingZone.at(spark, new_scratch_path(spark, label))
    zone.raw.append(read_table(spark, data_dir, "raw_weather"), "history")
    return zone


def _open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _load_backlog_in_batches(
    spark: SparkSession, data_dir: str, batch_size: int | None
) -> DataFrame:
    """Stream the stored topic in place, using the reader's byte limit per micro-batch.

    Micro-batches consist of whole files, so setting ``batch_size`` (in messages) first copies the topic
    into files small enough to respect that limit.
    """
    if batch_size is None:
        return _open_stored_topic(spark, data_dir).subscribe_messages()
    messages_per_file = min(
        math.ceil(batch_size / spark.sparkContext.defaultParallelism),
        FolderTopic.messages_per_file,
    )
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"), messages_per_file)
    read_table(spark, data_dir, "topic_messages").write.option(
        "maxRecordsPerFile", messages_per_file
    ).parquet(topic.path)
    return topic.subscribe_messages(batch_size)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the API responses and return the decoded topic messages."""
    root = new_scratch_path(spark, "publish")
    topic = FolderTopic.create(spark, f"{root}/topic")
    failure_table = publish.failure_table(spark, f"{root}/failed_responses")
    responses_df = stream_files(
        spark, table_path(data_dir, "api_responses"), API_RESPONSES_SCHEMA
    )
    await_queries(
        publish.stream_publish(
            responses_df, topic, failure_table, Progress(f"{root}/progress", drain=True)
        )
    )
    return decode_messages(topic.read_messages()).select(*OBSERVATION_SCHEMA.names)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on the topic and return the landing table."""
    zone, progress = _create_landing_zone(spark, "ingest")
    await_queries(
        ingest.stream_ingest(
            _open_stored_topic(spark, data_dir).subscribe_messages(), zone, progress
        )
    )
    return zone.raw.read()


def stream_drain(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Load the backlog in bounded micro-batches and return message totals per topic partition."""
    zone, progress = _create_landing_zone(spark, "drain")
    await_queries(
        ingest.stream_ingest(
            _load_backlog_in_batches(spark, data_dir, batch_size), zone, progress
        )
    )
    return loading.get_partition_totals(zone)


def stream_micro_batch(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Load the backlog in bounded micro-batches and return the per-batch load history."""
    zone, progress = _create_landing_zone(spark, "batches")
    await_queries(
        ingest.stream_ingest(
            _load_backlog_in_batches(spark, data_dir, batch_size), zone, progress
        )
    )
    return loading.get_load_history(zone)


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: datetime = FIRST_RUN_CUTOFF,
    first_run_time: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Load the topic in three runs an hour apart: up to ``first_run_cutoff``, the remainder, then no new data."""
    zone, progress = _create_landing_zone(spark, "resume")
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))

    def run_ingest(run_number: int) -> None:
        processing_time = timestamp_literal(
            first_run_time + timedelta(hours=run_number - 1)
        )
        await_queries(
            ingest.stream_ingest(
                topic.subscribe_messages(), zone, progress, clock=processing_time
            )
        )

    messages_df = read_table(spark, data_dir, "topic_messages")
    for batch_number in replay_in_two_batches(
        messages_df, "broker_timestamp", topic.path, first_run_cutoff
    ):
        run_ingest(batch_number)
    run_ingest(3)
    return zone.raw.read()


def stream_retry(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Test recovery: fail one table write after its files are written, restart, and return the table."""
    failure_injected = False

    def fail_once(written_df: DataFrame) -> None:
        nonlocal failure_injected
        if not failure_injected and not written_df.isEmpty():
            failure_injected = True
            raise OSError("recovery drill: this write fails on purpose")

    root = new_scratch_path(spark, "retry")
    zone, progress = LandingZone.at(spark, root, audit=fail_once), Progress(
        f"{root}/progress", drain=True
    )
    messages_df = _load_backlog_in_batches(spark, data_dir, batch_size)
    try:
        await_queries(ingest.stream_ingest(messages_df, zone, progress))
    except StreamingQueryException:
        if not failure_injected:
            raise
        await_queries(ingest.stream_ingest(messages_df, zone, progress))
    return zone.raw.read().select(*OBSERVATION_SCHEMA.names)


def stream_from_saved_offsets(
    spark: SparkSession, data_dir: str, group_id: str = "archive_loader"
) -> DataFrame:
    """Resume from a consumer group's committed offsets, rerun as a no-op, and return the loaded rows."""
    root = new_scratch_path(spark, "takeover")
    zone = LandingZone.at(spark, root, RAW_WEATHER_WITH_OFFSETS_SCHEMA)
    progress = Progress(f"{root}/progress", drain=True)
    topic = _open_stored_topic(spark, data_dir)
    commits_df = read_table(spark, data_dir, "offset_commits")
    for _ in range(2):
        await_queries(
            ingest.stream_from_committed_offsets(
                topic, commits_df, group_id, zone, progress
            )
        )
    return zone.raw.read().drop("processing_timestamp")


def stream_live_views(
    spark: SparkSession, data_dir: str, first_run_cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Capture the hourly trend view during ingestion: snapshot 1 at ``first_run_cutoff`` and 2 at the end."""
    zone, progress = _create_landing_zone(spark, "live-views")
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    messages_df = read_table(spark, data_dir, "topic_messages")
    snapshots = []
    for batch_number in replay_in_two_batches(
        messages_df, "broker_timestamp", topic.path, first_run_cutoff
    ):
        await_queries(
            ingest.stream_live_views(topic.subscribe_messages(), zone, progress)
        )
        snapshots.append(
            materialize(
                spark.table("hourly_temp_trend").select(
                    F.lit(batch_number).alias("snapshot"), "*"
                )
            )
        )
    return DataFrame.unionByName(*snapshots)


def create_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the landing table in the catalog, load the historical data, and describe its columns."""
    table = create_catalog_table(read_table(spark, data_dir, "raw_weather"))
    return landing.describe_columns(landing.scan_raw(spark, table.catalog_name))


def store_catalog_views(
    spark: SparkSession, data_dir: str, second_load_from: datetime = LAST_DAY
) -> DataFrame:
    """Read the five persistent views from another session: snapshot 1 before a second load and 2 after it."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    is_first_load = F.col("processing_timestamp") < timestamp_literal(second_load_from)
    table = create_catalog_table(raw_df.filter(is_first_load))
    reader_session = create_isolated_session(spark)
    snapshot_path = new_scratch_path(spark, "views")
    stored_views.store_views(spark, table.catalog_name)

    def take_snapshot(snapshot_number: int) -> DataFrame:
        reader_session.catalog.refreshTable(table.catalog_name)
        database = table.catalog_name.partition(".")[0]
        view_dfs = (
            reader_session.table(f"{database}.{name}").withColumn(
                "view_name", F.lit(name)
            )
            for name in VIEWS
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
        )
        return combined_df.select(
            F.lit(snapshot_number).alias("snapshot"), *_VIEW_COLUMNS
        )

    # Only the first snapshot needs to be materialized, as the table doesn't change after the second.
    take_snapshot(1).write.parquet(snapshot_path)
    table.append(raw_df.filter(~is_first_load), "rest")
    second_snapshot_df = take_snapshot(2)
    return (
        spark.read.schema(second_snapshot_df.schema)
        .parquet(snapshot_path)
        .unionByName(second_snapshot_df)
    )


def expire_history(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = FIRST_CUTOFF,
    second_cutoff: datetime = SECOND_CUTOFF,
) -> DataFrame:
    """Archive expired rows in two runs and return hourly aggregates over the full history."""
    table = _create_zone_with_history(spark, data_dir, "expire").raw
    archive = retention.Archive.at(spark, new_scratch_path(spark, "archive"))
    for cutoff in (first_cutoff, second_cutoff):
        retention.expire_history(table, archive, cutoff)
    return retention.get_hourly_history(table, archive)


def adopt_new_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "pressure",
    loaded_before: datetime = END_OF_HISTORY,
    clock: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Add ``field`` to the schema, backfill it from the topic, load the later messages, and return the table."""
    table_name = create_catalog_table(
        read_table(spark, data_dir, "raw_weather")
    ).catalog_name
    messages_df = read_table(spark, data_dir, "topic_messages")
    zone = LandingZone.at(spark, new_scratch_path(spark, "adopt"))
    evolution.evolve_schema(
        messages_df, zone, table_name, field, loaded_before, timestamp_literal(clock)
    )
    return landing.scan_raw(spark, table_name)


def append_raw(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Append the topic to a table of historical data in one batch and return the full table."""
    zone = _create_zone_with_history(spark, data_dir, "append")
    loading.append_raw(
        read_table(spark, data_dir, "topic_messages"),
        zone,
        clock=timestamp_literal(clock),
    )
    return zone.raw.read()


def backfill_merge(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Replay the topic to backfill observations missing from the history, and return the inserted rows."""
    zone = _create_zone_with_history(spark, data_dir, "backfill")
    return recovery.backfill_merge(
        read_table_parallel(spark, data_dir, "topic_messages"),
        zone.raw,
        timestamp_literal(clock),
    )


def redrive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the topic's dead letters and return each one with its recovery status."""
    zone = LandingZone.at(spark, new_scratch_path(spark, "redrive"))
    decoded_df = decode_messages(read_table_parallel(spark, data_dir, "topic_messages"))
    zone.dead_letters.append(get_rejected_messages(decoded_df), "topic")
    recovery.redrive_rejects(zone)
    recovered_df = recovery.read_redriven_rows(zone).select(
        *PARTITION_OFFSET_SCHEMA.names,
        F.lit(True).alias("recovered"),
        *OBSERVATION_SCHEMA.names,
    )
    unrecovered_df = zone.dead_letters.read().select(
        *PARTITION_OFFSET_SCHEMA.names, F.lit(False).alias("recovered")
    )
    return recovered_df.unionByName(unrecovered_df, allowMissingColumns=True)


def hourly_trend_upsert(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert three loads into an hourly trend table. The second spans one day and the third is applied twice."""
    trend_table = maintenance.get_trend_table(
        spark, new_scratch_path(spark, "hourly-trend")
    )
    raw_df = read_table(spark, data_dir, "raw_weather")
    processing_time = F.col("processing_timestamp")
    second_start = timestamp_literal(second_load_from)
    third_start = timestamp_literal(second_load_from + timedelta(days=1))
    load_filters = {
        1: processing_time < second_start,
        2: (processing_time >= second_start) & (processing_time < third_start),
        3: processing_time >= third_start,
    }
    for load_number in (1, 2, 3, 3):
        maintenance.upsert_hourly_trend(
            raw_df.filter(load_filters[load_number]), load_number, trend_table
        )
    return trend_table.read().drop("total")


def compact_raw_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the landing table by measurement date, and return daily row counts."""
    return maintenance.compact_raw_by_day(
        read_table(spark, data_dir, "raw_weather"),
        new_scratch_path(spark, "raw-by-day"),
    )


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated table with the latest revision of each station measurement."""
    deduplicated_df = cleaning.deduplicate_measurements(
        read_table(spark, data_dir, "raw_weather")
    )
    return write_table(deduplicated_df, new_scratch_path(spark, "measurements"))


def repair_clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the landing table, correcting local timestamps that were misinterpreted as UTC."""
    repaired_df = cleaning.repair_clock_shift(
        read_table(spark, data_dir, "raw_weather")
    )
    return write_table(repaired_df, new_scratch_path(spark, "repaired"))


def curate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a curated measurements table, correcting city names, timestamps, units and out-of-range values."""
    raw_df = read_table(spark, data_dir, "raw_weather")
    cities_df = read_table(spark, data_dir, "cities")
    return maintenance.curate_measurements(
        raw_df, cities_df, new_scratch_path(spark, "curated")
    )
