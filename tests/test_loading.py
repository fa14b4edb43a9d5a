"""Tests for exactly-once publishing and loading across stops, restarts and write failures.

The rejected messages and failed API responses used here are synthetic.
"""

import math
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.jobs.end_to_end import run_end_to_end
from skyledger.jobs.loading import append_raw, get_load_history, get_partition_totals
from skyledger.operators.offsets import get_committed_offsets
from skyledger.plans.catalog import load_reference_sql
from skyledger.plans.loading import queries
from skyledger.schemas import (
    API_RESPONSES_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    RAW_WEATHER_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
    RAW_WEATHER_WITH_OFFSETS_SCHEMA,
)
from skyledger.sources.folders import Folder
from skyledger.sources.landing import LandingZone
from skyledger.sources.response_files import land_responses, scan_responses
from skyledger.sources.tables import AppendTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import ingest
from skyledger.streaming.publish import failure_table
from skyledger.streaming.runner import Progress, await_queries
from tests.support import (
    ABSENT,
    assert_matches_sql,
    at,
    body,
    write_stream_file,
    create_df,
    message,
    get_physical_plan,
    response,
    collect_rows,
    read_table_rows,
    create_topic_df,
    collect_values,
    wire,
)

# Two duplicate messages, one with a missing field, and two that are rejected.
MIXED_PAYLOADS = [wire(), wire(), wire(humidity=ABSENT), b"{", wire(temperature=None)]


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone.at(
        spark, str(tmp_path / "zone"), RAW_WEATHER_WITH_OFFSETS_SCHEMA
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), messages_per_file=10)


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"), drain=True)


def send_messages(topic, payloads, first_offset=0, partition=0):
    rows = [
        message(offset, payload, partition=partition)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    write_stream_file(topic.path, rows, TOPIC_MESSAGES_SCHEMA)


def assert_mixed_payloads_loaded_once(zone):
    assert collect_values(zone.raw.read(), "topic_offset") == [0, 1, 2]
    assert collect_values(zone.incomplete.read(), "topic_offset") == [2]
    assert collect_values(zone.dead_letters.read(), "topic_offset", "value") == [
        (3, MIXED_PAYLOADS[3]),
        (4, MIXED_PAYLOADS[4]),
    ]
    assert collect_values(
        get_partition_totals(zone),
        "messages",
        "rows_written",
        "rejected",
        "next_offset",
    ) == [(5, 3, 2, 5)]


def test_append_raw_is_idempotent_per_load_id(spark, zone):
    for _ in range(2):
        append_raw(create_topic_df(spark, MIXED_PAYLOADS), zone, "dump")
    assert_mixed_payloads_loaded_once(zone)


def test_ledger_write_does_not_rescan_messages(spark, zone, monkeypatch):
    plans = {}
    monkeypatch.setattr(
        AppendTable,
        "append",
        lambda table, df, _: plans.update({table.path: get_physical_plan(df)}),
    )
    # Plans are captured from stdout, so the writes must run sequentially.
    monkeypatch.setattr(
        "skyledger.jobs.loading.side_by_side",
        lambda _, write, writes: list(map(write, writes)),
    )
    append_raw(create_topic_df(spark, MIXED_PAYLOADS), zone)
    assert (
        "InMemoryTableScan" in plans[zone.raw.path]
        and "InMemoryTableScan" not in plans[zone.ledger.path]
    )


def test_ledger_counts_null_and_duplicate_messages_in_single_file(spark, zone):
    messages = [message(0, wire())] * 2 + [
        message(None, None, partition=None),
        message(7, MIXED_PAYLOADS[2], partition=1),
    ]
    append_raw(create_df(spark, messages, TOPIC_MESSAGES_SCHEMA), zone)
    ledger_rows = collect_values(
        zone.ledger.read(),
        "topic_partition",
        "messages",
        "rows_written",
        "rejected",
        "next_offset",
    )
    assert ledger_rows == [(None, 1, 0, 1, None), (0, 2, 2, 0, 1), (1, 1, 1, 0, 8)]
    assert [
        table.read().count() for table in (zone.raw, zone.dead_letters, zone.incomplete)
    ] == [3, 1, 1]
    assert len(zone.ledger.read().inputFiles()) == 1


def test_empty_load_is_committed_without_day_partition(spark, zone):
    append_raw(create_topic_df(spark, []), zone, "nothing", by_day=True)
    assert (
        zone.raw.loads() == zone.ledger.loads() == ["nothing"]
        and zone.ledger.read().isEmpty()
    )
    assert zone.incomplete.loads() == zone.dead_letters.received.loads() == []


def test_final_partial_batch_is_written_before_stopping(topic, zone, progress):
    for first_offset, size in ((0, 10), (10, 10), (20, 3)):
        send_messages(topic, [wire()] * size, first_offset)
    await_queries(
        ingest.stream_ingest(topic.subscribe_messages(batch_size=10), zone, progress)
    )
    assert collect_values(get_load_history(zone), "rows_written") == [3, 10, 10]


def test_small_batch_is_written_as_single_file(topic, zone, progress):
    send_messages(topic, [wire(temperature=degrees) for degrees in range(40)])
    await_queries(ingest.stream_ingest(topic.subscribe_messages(), zone, progress))
    assert len(zone.raw.read().inputFiles()) == 1


@pytest.mark.parametrize("table", ["raw", "incomplete", "ledger"])
def test_restart_completes_batch_after_any_write_failure(topic, zone, progress, table):
    def fail_audit(written_df):
        raise OSError("the disk is full")

    send_messages(topic, MIXED_PAYLOADS)
    failing_zone = replace(
        zone, **{table: replace(getattr(zone, table), audit=fail_audit)}
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_queries(
            ingest.stream_ingest(topic.subscribe_messages(), failing_zone, progress)
        )
    assert getattr(zone, table).read().isEmpty() and zone.ledger.read().isEmpty()
    await_queries(ingest.stream_ingest(topic.subscribe_messages(), zone, progress))
    assert_mixed_payloads_loaded_once(zone)


def test_consumer_groups_resume_and_commit_offsets_independently(
    spark, topic, zone, progress
):
    for partition in (0, 1):
        send_messages(topic, [wire()] * 3, partition=partition)
    commits = [
        ("a/b", 0, 3, at(1)),
        ("a/b", 0, 2, at(2)),
        ("other", 0, 3, at(1)),
        ("other", 1, 2, at(1)),
    ]
    commits_df = create_df(
        spark,
        [dict(zip(OFFSET_COMMITS_SCHEMA.names, commit)) for commit in commits],
        OFFSET_COMMITS_SCHEMA,
    )
    for group_id in ("a/b", "other", "a/b"):
        await_queries(
            ingest.stream_from_committed_offsets(
                topic, commits_df, group_id, zone, progress
            )
        )
    assert collect_values(zone.raw.read(), "topic_partition", "topic_offset") == [
        (0, 2),
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 2),
    ]
    committed_offsets = collect_values(
        get_committed_offsets(zone.ledger.read()),
        "group_id",
        "topic_partition",
        "next_offset",
    )
    assert committed_offsets == [("a/b", 0, 3), ("a/b", 1, 3), ("other", 1, 3)]


def test_late_message_updates_its_event_time_hour_in_live_view(
    spark, topic, zone, progress
):
    send_messages(
        topic, [wire(temperature=1, api_timestamp=at(-48)), wire(temperature=9)]
    )
    query = ingest.stream_live_views(
        topic.subscribe_messages(),
        zone,
        Progress(progress.folder, interval_seconds=0.1),
    )
    try:
        query.processAllAvailable()
        assert collect_values(spark.table("hourly_temp_trend"), "hour", "avg_temp") == [
            (at(-48), 1),
            (at(0), 9),
        ]
        send_messages(
            topic, [wire(temperature=3, api_timestamp=at(-47.5))], first_offset=2
        )
        query.processAllAvailable()
        assert collect_values(spark.table("hourly_temp_trend"), "hour", "avg_temp") == [
            (at(-48), 2),
            (at(0), 9),
        ]
    finally:
        query.stop()


def test_end_to_end_pipeline_resumes_from_checkpoint(spark, tmp_path):
    responses_path = str(tmp_path / "responses")
    root = str(tmp_path / "system")
    response_batches = [
        [response(1, body()), response(2, body(main={})), response(3, "{}", 404)],
        [response(4, body())],
        [],
    ]
    exported_counts = []
    for responses in response_batches:
        if responses:
            land_responses(
                create_df(spark, responses, API_RESPONSES_SCHEMA), responses_path
            )
        manifest_df = run_end_to_end(
            scan_responses(spark, responses_path, streaming=True),
            root,
            f"{root}/exports",
        )
        exported_counts += collect_values(
            manifest_df.filter("relation = 'raw_weather'"), "row_count"
        )
    assert exported_counts == [1, 2, 2]
    assert collect_values(
        failure_table(spark, f"{root}/failed_responses").read(), "response_id"
    ) == [3]
    assert collect_values(
        LandingZone.at(spark, root).dead_letters.read(), "reason"
    ) == ["missing_temperature"]


def test_consumer_stores_valid_messages_with_current_processing_timestamp(
    spark, data_dir
):
    started_at = datetime.now(UTC) - timedelta(seconds=1)
    raw_df = queries.stream_ingest(spark, data_dir)
    assert raw_df.schema == RAW_WEATHER_SCHEMA
    assert_matches_sql(
        raw_df.drop("processing_timestamp"),
        data_dir,
        load_reference_sql()["stream_retry"],
    )
    assert all(
        started_at <= timestamp <= datetime.now(UTC)
        for timestamp in set(collect_values(raw_df, "processing_timestamp"))
    )


def test_micro_batches_respect_size_limit_and_account_for_every_message(
    spark, awkward_dir
):
    message_count = len(read_table_rows(awkward_dir, "topic_messages"))
    batch_size = 50 * spark.sparkContext.defaultParallelism
    batches = collect_rows(
        queries.stream_micro_batch(spark, awkward_dir, batch_size=batch_size)
    )
    assert len(batches) == math.ceil(message_count / batch_size)
    assert sum(batch["messages"] for batch in batches) == message_count
    assert all(
        batch["rows_written"] + batch["rejected"] == batch["messages"] <= batch_size
        for batch in batches
    )


def test_create_raw_table_reports_schema_and_non_null_counts(spark, data_dir):
    rows = read_table_rows(data_dir, "raw_weather")
    column_stats = collect_values(
        queries.create_raw_table(spark, data_dir).filter("description != ''"),
        *("ordinal", "column_name", "data_type", "nullable", "filled_rows"),
    )
    assert column_stats == [
        (
            ordinal,
            field.name,
            field.dataType.simpleString(),
            True,
            sum(row[field.name] is not None for row in rows),
        )
        for ordinal, field in enumerate(RAW_WEATHER_SCHEMA, start=1)
    ]


def test_valid_batch_writes_only_raw_and_ledger_by_day_without_listing_directories(
    spark, topic, zone, progress, tmp_path, monkeypatch
):
    zone.raw.of_day(at(0).date()).append(
        create_df(spark, [{"temperature": 1.0}], RAW_WEATHER_WITH_OFFSETS_SCHEMA)
    )
    send_messages(topic, [wire()])
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        await_queries(ingest.stream_ingest(topic.subscribe_messages(), zone, progress))
    assert {path.name for path in (tmp_path / "zone").iterdir()} == {
        "raw_weather",
        "load_ledger",
    }
    today = max(
        filter(None, collect_values(zone.raw.read(), "processing_timestamp"))
    ).date()
    assert [
        f"/day-{today}/" in path for path in zone.raw.read_day(today).inputFiles()
    ] == [True]
    assert zone.raw.read().count() == 2 and zone.raw.read_day(at(-48).date()).isEmpty()
