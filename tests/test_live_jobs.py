"""Live table contents are independent of batch boundaries, restarts and replayed batches."""

import random
from pathlib import Path

import pytest

from skyledger.operators import views
from skyledger.plans.catalog import load_reference_sql
from skyledger.schemas import PARTITION_OFFSET_SCHEMA
from skyledger.sources.dataset import TABLE_SCHEMAS
from skyledger.sources.file_streams import stream_files
from skyledger.streaming.live_jobs import LIVE_JOBS
from skyledger.streaming.rollups import Rollups
from skyledger.streaming.runner import Progress
from tests.support import (
    assert_matches_sql,
    at,
    body,
    write_stream_file,
    create_df,
    message,
    reading,
    response,
    read_table_rows,
    collect_values,
    wire,
)

STATEMENTS = load_reference_sql()
ORDER_SENSITIVE_JOBS = ("closed-hours", "wind-alerts")
ARRIVAL_TIME_COLUMNS = {
    "topic_messages": "broker_timestamp",
    "raw_weather": "processing_timestamp",
}


class JobHarness:
    """Test harness that restarts a streaming job for each input batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder
        self.job = LIVE_JOBS[name]
        self.output = self.job.output(spark, str(folder / "output"))

    def feed(self, *input_batches):
        """Write a list of rows to each input, then run the job until all available data is processed."""
        for table, rows in zip(self.job.inputs, input_batches):
            write_stream_file(self.folder / table, rows, TABLE_SCHEMAS[table])
        streams = [
            stream_files(self.spark, str(self.folder / table), TABLE_SCHEMAS[table])
            for table in self.job.inputs
        ]
        self.job.run(
            streams,
            str(self.folder / "output"),
            Progress(str(self.folder / "progress"), drain=True),
        )

    def lose_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.folder, "progress").rglob("commits"):
            last_batch_id = max(
                int(path.name)
                for path in commits_dir.glob("[0-9]*")
                if path.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


def split_into_thirds(data_dir, table, in_order):
    rows = read_table_rows(data_dir, table)
    random.Random(11).shuffle(rows)
    if in_order:
        rows.sort(
            key=lambda row: [
                row.get(name, 0)
                for name in (
                    ARRIVAL_TIME_COLUMNS[table],
                    *PARTITION_OFFSET_SCHEMA.names,
                )
            ]
        )
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_output_is_independent_of_batch_boundaries_and_replay(
    spark, awkward_dir, tmp_path, name
):
    harness = JobHarness(spark, tmp_path, name)
    first, second, third = zip(
        *(
            split_into_thirds(awkward_dir, table, name in ORDER_SENSITIVE_JOBS)
            for table in harness.job.inputs
        )
    )
    harness.feed(*first)
    harness.feed(*second)
    harness.lose_last_commit()
    harness.feed(*third)
    query_name = (
        "stream_rollup_scorecard"
        if name == "rollups"
        else f"stream_{name.replace('-', '_')}"
    )
    assert_matches_sql(harness.output.read(), awkward_dir, STATEMENTS[query_name])


def test_hourly_window_closes_once_and_ignores_clock_skew(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "closed-hours")
    harness.feed(
        [
            reading(),
            reading(api_timestamp=at(90_000)),
            reading("other", time=at(3, seconds=-1)),
        ]
    )
    assert harness.output.read().isEmpty()
    harness.feed([reading("other", time=at(3)), reading(processing_timestamp=at(3.5))])
    assert collect_values(harness.output.read(), "city", "hour", "readings") == [
        ("Aldmere", at(0), 1)
    ]
    assert collect_values(harness.output.set_aside.read(), "api_timestamp") == [
        at(0),
        at(90_000),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "feed-sessions")
    harness.feed([reading(ingestion_timestamp=at(hours)) for hours in (0, 2, 9)])
    harness.feed([reading(ingestion_timestamp=at(1))])
    sessions = collect_values(
        harness.output.read(), "started_at", "ended_at", "readings"
    )
    assert sessions == [(at(0), at(2), 3), (at(9), at(9), 1)]


def test_alert_stays_open_across_restart_until_wind_is_light(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "wind-alerts")
    messages = [
        message(offset, wire(wind_speed=speed))
        for offset, speed in enumerate([2, 14, 8, 20, 7.99, 1])
    ]
    harness.feed(messages[:3])
    assert collect_values(harness.output.open_alerts.read(), "city") == ["Aldmere"]
    harness.feed(messages[3:])
    assert collect_values(harness.output.read(), "topic_offset", "event") == [
        (1, "raised"),
        (4, "cleared"),
    ]
    assert harness.output.open_alerts.read().isEmpty()


def test_response_is_undelivered_until_matching_message_arrives(spark, tmp_path):
    def make_message(offset, city, delay_minutes):
        return message(offset, wire(city=city), at(minutes=1 + delay_minutes))

    harness = JobHarness(spark, tmp_path, "delivery-check")
    harness.feed(
        [response(1, body(), city="slow"), response(2, body(), city="lost")],
        [make_message(0, "early", 0)],
    )
    assert collect_values(harness.output.undelivered.read(), "city") == ["lost", "slow"]
    harness.feed(
        [response(3, body(), city="early")],
        [
            make_message(1, "slow", 10),
            make_message(2, "lost", 10.1),
            make_message(3, "early", 2),
        ],
    )
    assert collect_values(harness.output.undelivered.read(), "city") == ["lost"]
    assert collect_values(harness.output.read(), "city", "deliveries") == [
        ("early", 2),
        ("lost", 0),
        ("slow", 1),
    ]


def test_rollup_views_match_raw_table_views(spark, awkward_dir, tmp_path):
    rollups = Rollups.at(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        split_into_thirds(awkward_dir, "raw_weather", in_order=False)
    ):
        rollups.add(create_df(spark, rows), f"load-{batch_id}")
    rollups.register_views()
    for name in views.VIEWS:
        assert_matches_sql(spark.table(name), awkward_dir, STATEMENTS[name])


def test_starting_job_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    JobHarness(spark, tmp_path, "city-ranking").feed([reading()])
    assert spark.conf.getAll == original_conf
