"""Order-sensitive jobs produce the same results regardless of batch boundaries, without losing rows."""

from dataclasses import replace
from time import sleep

import pytest

from skyledger.schemas import RAW_WEATHER_SCHEMA, TOPIC_MESSAGES_SCHEMA
from skyledger.sources.file_streams import stream_files
from skyledger.sources.tables import KeyedTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.alerts import (
    AlertTables,
    process_alert_signals,
    stream_wind_alerts,
)
from skyledger.streaming.live_jobs import LIVE_JOBS
from skyledger.streaming.runner import Progress
from tests.support import at, write_stream_file, message, reading, collect_values, wire

# One partition has high winds at 13:00 and 15:00. The other, read last, has a calm reading in between.
INTERLEAVED = [
    message(0, wire(wind_speed=20), at(1)),
    message(1, wire(wind_speed=20), at(3)),
    message(0, wire(wind_speed=2), at(2), partition=1),
]
EVENTS = [(at(1), "raised"), (at(2), "cleared"), (at(3), "raised")]


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def topic(spark, tmp_path):
    for row in INTERLEAVED:
        write_stream_file(tmp_path / "topic", [row], TOPIC_MESSAGES_SCHEMA)
        # Files with the same modification time are read in nondeterministic order.
        sleep(0.05)
    return FolderTopic(spark, str(tmp_path / "topic"), messages_per_file=1)


def die(*_arguments):
    raise OSError("the job was killed")


@pytest.mark.parametrize("batch_size", [1, 2, None])
def test_interleaved_partitions_produce_same_alerts_for_any_batch_size(
    topic, progress, tmp_path, batch_size
):
    tables = LIVE_JOBS["wind-alerts"].run(
        [topic.subscribe_messages(batch_size)], str(tmp_path / "alerts"), progress
    )
    assert collect_values(tables.read(), "broker_timestamp", "event") == EVENTS
    assert collect_values(tables.open_alerts.read(), "broker_timestamp") == [at(3)]
    assert tables.waiting.read().isEmpty()


def test_signals_are_processed_once_all_partitions_advance_past_them(
    spark, topic, progress, tmp_path, monkeypatch
):
    tables = AlertTables.at(spark, str(tmp_path / "alerts"))
    stream_wind_alerts(
        topic.subscribe_messages(1), tables, progress, partitions=2
    ).query.awaitTermination()
    assert collect_values(tables.read(), "broker_timestamp", "event") == EVENTS[:1]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "remove", die)
        process_alert_signals(tables)
    process_alert_signals(tables)
    assert collect_values(tables.read(), "broker_timestamp", "event") == EVENTS


def test_long_running_job_fully_processes_each_backlog(
    spark, topic, progress, tmp_path
):
    def wait_for_row_count(count):
        return any(
            not job.awaitTermination(1) and tables.read().count() == count
            for _ in range(120)
        )

    tables = AlertTables.at(spark, str(tmp_path))
    interval_progress = replace(progress, drain=False, interval_seconds=0.1)
    job = stream_wind_alerts(topic.subscribe_messages(), tables, interval_progress)
    try:
        assert wait_for_row_count(3)
        write_stream_file(
            topic.path, [message(2, wire(wind_speed=1), at(4))], TOPIC_MESSAGES_SCHEMA
        )
        assert wait_for_row_count(4)
    finally:
        job.stop()
    assert collect_values(tables.read(), "broker_timestamp", "event") == [
        *EVENTS,
        (at(4), "cleared"),
    ]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_every_row_is_in_closed_window_open_window_or_quarantine(
    spark, progress, tmp_path, monkeypatch, files_per_batch
):
    def process_readings(*hours):
        for hour in hours:
            write_stream_file(
                tmp_path / "raw", [reading(time=at(hour))], RAW_WEATHER_SCHEMA
            )
        raw_stream = stream_files(
            spark, str(tmp_path / "raw"), RAW_WEATHER_SCHEMA, files_per_batch
        )
        return LIVE_JOBS["closed-hours"].run(
            [raw_stream], str(tmp_path / "hours"), progress
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "remove", die)
        process_readings(9, 0)
    tables = process_readings(0.5, 7, 10)
    assert collect_values(tables.read(), "hour", "readings") == [(at(0), 1), (at(7), 1)]
    assert collect_values(tables.open_hours.read(), "hour", "readings") == [
        (at(9), 1),
        (at(10), 1),
    ]
    assert collect_values(tables.set_aside.read(), "api_timestamp") == [at(0.5)]
