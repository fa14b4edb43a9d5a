"""Tests for CSV exports as read by downstream consumers."""

import csv
from collections import Counter

import pytest

from skyledger.jobs.exports import export_all
from skyledger.operators.export_lines import parse_export_lines
from skyledger.operators.views import VIEWS
from skyledger.plans.catalog import load_reference_sql
from skyledger.plans.exports import queries
from skyledger.schemas import (
    EXPORT_LINES_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_WEATHER_SCHEMA,
)
from skyledger.sources.csv_files import export_csv, read_csv, write_csv
from skyledger.sources.tables import AppendTable
from tests.support import (
    EDGE_CASE_READINGS,
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    reading,
    collect_rows,
    run_sql,
    collect_values,
)

HEADER = ",".join(RAW_WEATHER_SCHEMA.names)
CSV_TIMESTAMPS = "2025-10-24 12:00:00.250000 UTC,2025-10-24 12:01:00.250000 UTC,2025-10-24 12:01:01.250000 UTC"


def shards(folder):
    return [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(folder.glob("*.csv"))
    ]


def test_csv_output_format(spark, tmp_path):
    row = reading(
        ' "Old", Port\\',
        time=at(seconds=0.25),
        weather_main="",
        weather_description=None,
    )
    export_csv(create_df(spark, [row]), str(tmp_path / "export"))
    assert shards(tmp_path / "export") == [
        [HEADER, f'" ""Old"", Port\\",7.25,64,"",,3.5,{CSV_TIMESTAMPS}']
    ]


def test_every_shard_has_header_and_reexport_overwrites_all_shards(spark, tmp_path):
    folder = tmp_path / "export"
    export_csv(
        create_df(spark, [reading("old")] * 5).coalesce(1), str(folder), rows_per_file=2
    )
    assert [(lines[0], len(lines) - 1) for lines in shards(folder)] == [
        (HEADER, 2),
        (HEADER, 2),
        (HEADER, 1),
    ]
    export_csv(create_df(spark, [reading("new")]), str(folder))
    assert [
        row["city"] for lines in shards(folder) for row in csv.DictReader(lines)
    ] == ["new"]


def test_export_with_row_limit_does_not_introduce_duplicates(spark, tmp_path):
    cities = ["a"] * 8 + ["b", "c"]
    export_csv(
        create_df(spark, map(reading, cities)), str(tmp_path / "export"), max_rows=9
    )
    exported_counts = Counter(
        collect_values(
            read_csv(spark, str(tmp_path / "export"), RAW_WEATHER_SCHEMA), "city"
        )
    )
    assert exported_counts.total() == 9 and exported_counts <= Counter(cities)


def test_read_csv_fails_on_schema_mismatch(spark, tmp_path):
    export_csv(create_df(spark, [reading()]), str(tmp_path / "export"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "export"), OBSERVATION_SCHEMA).collect()


def test_manifest_lists_table_and_views(spark, data_dir):
    statements = {"raw_weather": "SELECT * FROM raw_weather"} | {
        name: load_reference_sql()[name] for name in VIEWS
    }
    expected_tables = {
        name: run_sql(data_dir, statement) for name, statement in statements.items()
    }
    manifest = collect_rows(queries.export_all(spark, data_dir))
    assert {row["relation"]: (row["header"], row["row_count"]) for row in manifest} == {
        name: (",".join(table.column_names), table.num_rows)
        for name, table in expected_tables.items()
    }
    assert len(manifest) == 6 and all(row["file_count"] >= 1 for row in manifest)


@pytest.mark.parametrize("rows", [EDGE_CASE_READINGS, []], ids=["odd", "empty"])
def test_exported_rows_match_table_and_views(spark, tmp_path, rows):
    raw_df = create_df(spark, rows)
    row_counts = dict(
        collect_values(export_all(raw_df, str(tmp_path)), "relation", "row_count")
    )
    for name, source_df in {
        "raw_weather": raw_df,
        **{name: view(raw_df) for name, view in VIEWS.items()},
    }.items():
        expected = collect_rows(source_df)
        assert_same_rows(
            collect_rows(read_csv(spark, str(tmp_path / name), source_df.schema)),
            expected,
        )
        assert row_counts[name] == len(expected)


def test_all_exports_use_same_table_snapshot(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), RAW_WEATHER_SCHEMA)
    table.append(create_df(spark, [reading("early")]))
    snapshot_df = table.read()
    table.append(create_df(spark, [reading("late")]))
    assert (
        collect_values(export_all(snapshot_df, str(tmp_path / "exports")), "row_count")
        == [1] * 6
    )
    trend_lines = [
        line
        for lines in shards(tmp_path / "exports" / "hourly_temp_trend")
        for line in lines[1:]
    ]
    assert trend_lines == ["early,2025-10-24 12:00:00 UTC,7.25,7.25,7.25"]


def test_parse_export_lines_classifies_each_line(spark):
    # The invalid cases are intentionally malformed.
    valid_line = f"Aldmere,7.25,64,Clouds,,3.5,{CSV_TIMESTAMPS}"
    cases = {
        valid_line: "good",
        HEADER: "skipped",
        "": "skipped",
        valid_line.replace("Aldmere", 'Ald"mere'): "bad_quoting",
        valid_line.replace("7.25", "7,25"): "wrong_field_count",
        valid_line.replace("7.25", ""): "missing_temperature",
        valid_line.replace(" UTC", ""): "type_error",
    }
    lines_df = create_df(
        spark,
        [{"line_no": line_no, "line": line} for line_no, line in enumerate(cases)],
        EXPORT_LINES_SCHEMA,
    )
    assert collect_values(parse_export_lines(lines_df), "line_no", "verdict") == list(
        enumerate(cases.values())
    )


def test_export_with_row_limit_reports_truncation(spark, tmp_path):
    manifest_df = export_all(
        create_df(spark, [reading(time=at(hour // 2)) for hour in range(5)]),
        str(tmp_path),
        max_rows=2,
    )
    actual = {
        name: stats
        for name, *stats in collect_values(
            manifest_df, "relation", "row_count", "source_rows", "truncated"
        )
    }
    assert actual["raw_weather"] == [2, 5, True] and actual["hourly_temp_trend"] == [
        2,
        3,
        True,
    ]
    assert actual["wind_analysis"] == [1, 1, False]


def test_failed_write_preserves_all_previous_exports(spark, tmp_path, monkeypatch):
    def write_or_fail(df, *args):
        if "wind_category" in df.columns:
            raise OSError("the disk is full")
        write_csv(df, *args)

    export_all(create_df(spark, [reading()]), str(tmp_path))
    previous_files = set(tmp_path.glob("[!_]*/*.csv"))
    monkeypatch.setattr("skyledger.jobs.exports.write_csv", write_or_fail)
    with pytest.raises(OSError):
        export_all(create_df(spark, [reading("new")]), str(tmp_path))
    assert (
        set(tmp_path.glob("[!_]*/*.csv")) == previous_files
        and len({path.parent for path in previous_files}) == 6
    )


def test_export_all_scans_source_three_times(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    export_all(
        create_df(spark, [reading()]).mapInArrow(count_rows, RAW_WEATHER_SCHEMA),
        str(tmp_path),
    ).collect()
    assert rows_read.value == 3


def test_city_views_are_written_from_precomputed_aggregates(
    spark, tmp_path, monkeypatch
):
    city_views = []

    def write_and_capture(df, *args):
        if {"rank_hottest", "wind_category"} & set(df.columns):
            city_views.append(df)
        write_csv(df, *args)

    monkeypatch.setattr("skyledger.jobs.exports.write_csv", write_and_capture)
    export_all(create_df(spark, [reading(), reading(time=at(1))]), str(tmp_path))
    assert [
        "hashpartitioning(city" in get_physical_plan(view) for view in city_views
    ] == [False, False]
