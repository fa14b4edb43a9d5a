"""Tests for jobs that persist catalog state or rewrite rows: views, table exports, retention and schema evolution."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from skyledger.cli import main
from skyledger.jobs import exports, retention
from skyledger.jobs.evolution import evolve_schema
from skyledger.jobs.loading import append_raw
from skyledger.jobs.stored_views import store_views
from skyledger.operators.views import VIEWS
from skyledger.plans.catalog import load_reference_sql
from skyledger.plans.loading.queries import store_catalog_views
from skyledger.plans.sandbox import create_catalog_table
from skyledger.schemas import TOPIC_MESSAGES_SCHEMA
from skyledger.sources.folders import Folder
from skyledger.sources.landing import LandingZone, scan_raw
from tests.support import (
    EDGE_CASE_READINGS,
    assert_matches_sql,
    assert_same_rows,
    at,
    write_stream_file,
    create_df,
    message,
    reading,
    collect_rows,
    create_session,
    read_table_rows,
    create_topic_df,
    collect_values,
    wire,
    write_data_folder,
)


def test_stored_views_match_session_views_in_both_snapshots(spark, data_dir):
    snapshots_df = store_catalog_views(spark, data_dir, second_load_from=at(1))
    raw_rows = read_table_rows(data_dir, "raw_weather")
    first_load_df = create_df(
        spark, [row for row in raw_rows if row["processing_timestamp"] < at(1)]
    )
    for name, view in VIEWS.items():
        expected_df = view(first_load_df)
        first_df, second_df = (
            snapshots_df.filter(f"snapshot = {n} AND view_name = '{name}'")[
                expected_df.columns
            ]
            for n in (1, 2)
        )
        assert_same_rows(collect_rows(first_df), collect_rows(expected_df))
        assert_matches_sql(second_df, data_dir, load_reference_sql()[name])


def test_snapshots_handle_empty_load_followed_by_edge_case_rows(spark, tmp_path):
    folder = write_data_folder(tmp_path, {"raw_weather": EDGE_CASE_READINGS})
    snapshots_df = store_catalog_views(spark, folder, second_load_from=at(-1))
    rows = collect_rows(snapshots_df)
    assert snapshots_df.sparkSession is spark and {row["snapshot"] for row in rows} == {
        2
    }
    for name, view in VIEWS.items():
        expected_df = view(create_df(spark, EDGE_CASE_READINGS))
        actual_rows = [
            {column: row[column] for column in expected_df.columns}
            for row in rows
            if row["view_name"] == name
        ]
        assert_same_rows(actual_rows, collect_rows(expected_df))


def test_stored_view_exported_from_another_session_includes_later_loads(
    spark, tmp_path
):
    table = create_catalog_table(
        create_df(spark, [reading("a", 1e15), reading("a", 0.03)])
    )
    path = str(tmp_path / "export")
    store_views(spark, table.catalog_name)
    other_session = create_session(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    view_name = table.catalog_name.replace("raw_weather", "hourly_temp_trend")
    assert exports.export_catalog_table(other_session, view_name, path).count() == 1
    table.append(create_df(spark, [reading("a", -1e15), reading("b", 1e-20)]))
    exported_df = exports.export_catalog_table(other_session, view_name, path)
    with pytest.raises(AnalysisException):
        exports.export_catalog_table(other_session, "no_such_table", path)
    assert collect_values(exported_df, "city", "hour", "avg_temp") == [
        ("a", at(0), 0.01),
        ("b", at(0), 1e-20),
    ]


@pytest.fixture
def aged(spark, tmp_path):
    """Return a table with an expired, a partially expired and a recent load, along with its archive."""
    table = LandingZone.at(spark, str(tmp_path / "a zone")).raw
    for load_id, hours in {"old": (0, 0), "mixed": (1, 2), "young": (3,)}.items():
        rows = [
            reading(temperature=hour, processing_timestamp=at(hour)) for hour in hours
        ]
        table.append(create_df(spark, rows), load_id)
    return table, retention.Archive.at(spark, str(tmp_path / "archive"))


def assert_expired_rows_archived(table, archive):
    assert collect_values(archive.rows.read(), "temperature") == [0, 0, 1]
    assert collect_values(table.read(), "temperature") == [2, 3]
    history_df = retention.get_hourly_history(table, replace(archive, rows=None))
    assert collect_values(history_df, "archived_rows", "live_rows", "avg_temp") == [
        (3, 2, 1.2)
    ]


def test_expiry_preserves_recent_loads_and_prevents_load_id_reuse(spark, aged):
    table, archive = aged
    recent_files = table.read_load("young").inputFiles()
    for _ in range(2):
        retention.expire_history(table, archive, at(2))
    assert not table.append(create_df(spark, [reading()]), "old")
    assert table.read_load("young").inputFiles() == recent_files
    assert_expired_rows_archived(table, archive)


@pytest.mark.parametrize("renames", range(1, 8))
def test_expiry_recovers_from_failure_at_any_step_without_loss_or_duplicates(
    aged, monkeypatch, renames
):
    allowed_renames = iter(range(renames))
    original_rename = Folder.rename_to

    def rename_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("the job was killed")
        original_rename(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename_to", rename_or_fail)
        retention.expire_history(*aged, at(2))
    with pytest.raises(RuntimeError, match="half rewritten"):
        retention.expire_history(*aged, at(3))
    retention.expire_history(*aged, at(2))
    assert_expired_rows_archived(*aged)


def test_new_column_is_backfilled_once_and_included_in_later_loads(spark, tmp_path):
    table_name = create_catalog_table(
        create_df(spark, [reading(None, 1), reading(None, 1), reading(temperature=2)])
    ).catalog_name
    old_payloads = [
        wire(reading(None, 1), pressure=value) for value in (990, "1001.5", "high")
    ] + [wire(Pressure=5)]
    new_payloads = [
        wire(reading(None, 1)),
        wire(temperature=3, pressure=1020),
        wire(temperature=4, pressure=[]),
        b"{",
    ]
    messages = [
        message(offset, value, at(offset >= len(old_payloads)))
        for offset, value in enumerate(old_payloads + new_payloads)
    ]
    zone = LandingZone.at(spark, str(tmp_path))
    for _ in range(2):
        zone = evolve_schema(
            create_df(spark, messages, TOPIC_MESSAGES_SCHEMA),
            zone,
            table_name,
            "pressure",
            at(1),
        )
    append_raw(create_topic_df(spark, [wire(temperature=5, pressure=7)]), zone)
    raw_df = scan_raw(spark, table_name)
    expected = [
        (1, None),
        (4, None),
        (2, None),
        (1, 1001.5),
        (1, 1001.5),
        (3, 1020),
        (5, 7),
    ]
    assert (
        sorted(collect_values(raw_df, "temperature", "pressure"), key=expected.index)
        == expected
    )
    assert raw_df.schema["pressure"].metadata["comment"] and len(raw_df.columns) == 10
    assert collect_values(zone.dead_letters.read(), "reason") == ["malformed_json"]
    with pytest.raises(ValueError):
        evolve_schema(create_topic_df(spark, []), zone, table_name, "City", at(1))


def test_commands_accept_catalog_table_name(spark, tmp_path):
    def run_command(template):
        main(
            template.format(
                root=tmp_path,
                table=table_name,
                zone=table.path.removesuffix("/raw_weather"),
            ).split()
        )

    table = create_catalog_table(create_df(spark, [reading()]))
    table_name = table.catalog_name
    write_stream_file(
        tmp_path / "topic", [message(0, wire(pressure=9))], TOPIC_MESSAGES_SCHEMA
    )
    run_command("store-views --table {table}")
    run_command(
        "adopt-field --table {table} --zone {zone} --topic {root}/topic --field pressure --before 2026-01-01T00:00Z"
    )
    run_command("append --table {table} --zone {zone} --topic {root}/topic")
    run_command(
        "expire --zone {zone} --archive {root}/archive --before 2026-01-01T00:00Z"
    )
    run_command("export --table {table} --target {root}/all")
    run_command("export-table --table {table} --target {root}/one")
    main(
        [
            "sql",
            "--table",
            table_name,
            "--statement",
            "SELECT * FROM wind_analysis",
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_values(
        spark.read.parquet(str(tmp_path / "archive/rows"), recursiveFileLookup=True),
        "pressure",
    ) == [9]
    for folder in ("all/raw_weather", "one"):
        assert collect_values(
            spark.read.csv(str(tmp_path / folder), header=True), "pressure"
        ) == ["9.0"]
    assert collect_values(spark.read.parquet(str(tmp_path / "answer")), "city") == [
        "Aldmere"
    ]
    assert (
        spark.newSession()
        .table(table_name.replace("raw_weather", "city_temperature_ranking"))
        .count()
        == 1
    )
