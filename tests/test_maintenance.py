"""Recovery and maintenance jobs are idempotent, even after a partial failure. Malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import maintenance, recovery
from skyledger.jobs.loading import append_raw
from skyledger.operators.cleaning import repair_clock_shift
from skyledger.schemas import CITIES_SCHEMA
from skyledger.sources.dataset import read_table
from skyledger.sources.landing import DeadLetters, LandingZone
from tests.support import (
    at,
    create_df,
    reading,
    read_table_rows,
    create_topic_df,
    collect_values,
    wire,
)


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone.at(spark, str(tmp_path / "zone"))


def test_backfill_inserts_each_missing_observation_once(spark, zone):
    existing_rows = [
        reading("kept"),
        reading("kept"),
        reading(None, ingestion_timestamp=None),
    ]
    zone.raw.append(create_df(spark, existing_rows))
    topic_df = create_topic_df(
        spark, map(wire, [*existing_rows, reading("lost"), reading("lost")])
    )
    assert collect_values(recovery.backfill_merge(topic_df, zone.raw), "city") == [
        "lost"
    ]
    assert recovery.backfill_merge(topic_df, zone.raw).isEmpty()
    assert collect_values(zone.raw.read(), "city") == [None, "kept", "kept", "lost"]


def test_restore_accounts_for_every_line_and_is_idempotent(
    spark, awkward_dir, zone, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    quarantine_path = str(tmp_path / "quarantine")
    assert not recovery.restore_from_export(
        lines_df, zone.raw, quarantine_path
    ).isEmpty()
    assert recovery.restore_from_export(lines_df, zone.raw, quarantine_path).isEmpty()
    lines = [row["line"] for row in read_table_rows(awkward_dir, "export_lines")]
    skipped_count = sum(line == "" or line.startswith("city,") for line in lines)
    valid_df = recovery.read_exported_csv(lines_df, quarantine_path)
    quarantined_df = spark.read.parquet(quarantine_path)
    assert valid_df.count() + skipped_count + quarantined_df.dropna().count() == len(
        lines
    )


def test_redrive_is_idempotent_after_partial_failure(spark, zone, monkeypatch):
    def simulate_crash(*args):
        raise OSError("the job was killed")

    append_raw(
        create_topic_df(
            spark,
            [
                wire(humidity="damp"),
                wire(humidity="damp"),
                wire(temperature="warm"),
                b"{",
            ],
        ),
        zone,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DeadLetters, "remove", simulate_crash)
        recovery.redrive_rejects(zone)
    for _ in range(2):
        recovery.redrive_rejects(zone)
    assert (
        collect_values(zone.raw.read(), "temperature", "humidity") == [(7.25, None)] * 2
    )
    assert collect_values(zone.dead_letters.read(), "topic_offset") == [2, 3]


def test_upsert_writes_only_affected_hours(spark, tmp_path):
    trend_table = maintenance.get_trend_table(spark, str(tmp_path))
    maintenance.upsert_hourly_trend(
        create_df(spark, [reading(None, 1), reading("other")]), 1, trend_table
    )
    late_df = create_df(spark, [reading(None, 2)])
    assert [
        maintenance.upsert_hourly_trend(late_df, 2, trend_table) for _ in range(2)
    ] == [True, False]
    aggregates = collect_values(
        trend_table.read(), "city", "avg_temp", "first_load", "last_load"
    )
    assert aggregates == [(None, 1.5, 1, 2), ("other", 7.25, 1, 1)]
    assert spark.read.parquet(str(max(tmp_path.glob("0*")))).count() == 1


def test_single_day_can_be_recompacted_independently(spark, tmp_path):
    path = str(tmp_path)
    rows = [reading(), reading(), reading(time=at(24)), reading(time=None)]
    maintenance.compact_raw_by_day(create_df(spark, rows), path)
    report_df = maintenance.compact_raw_by_day(
        create_df(spark, [*rows[:2], reading("late")]), path
    )
    assert collect_values(
        report_df, "day", "rows_in", "rows_out", "cities", "file_count"
    ) == [(at(0).date(), 3, 2, 2, 1)]
    days = collect_values(maintenance.read_raw_by_day(spark, path), "day")
    assert days == [None, at(0).date(), at(0).date(), at(24).date()]


def test_clock_shift_repair_is_idempotent(spark, awkward_dir):
    repaired_df = repair_clock_shift(read_table(spark, awkward_dir, "raw_weather"))
    assert set(collect_values(repaired_df, "shift_hours")) == {0, 1, 2, 14}
    assert repair_clock_shift(repaired_df).filter(F.col("shift_hours") != 0).isEmpty()


def test_curation_fixes_repairable_rows_and_quarantines_the_rest(spark, tmp_path):
    repairable_rows = [
        reading(" aldmere", 280.4, humidity=140),
        reading(time=at(2), processing_timestamp=at(seconds=62)),
    ]
    unusable_rows = [
        reading(" "),
        reading(time=None),
        reading(api_timestamp=at(90_000)),
        reading(temperature=99),
    ]
    cities_df = create_df(spark, [{"city": "Aldmere"}], CITIES_SCHEMA)
    curated_df = maintenance.curate_measurements(
        create_df(spark, repairable_rows + unusable_rows), cities_df, str(tmp_path)
    )
    assert collect_values(
        curated_df, "city", "api_timestamp", "temperature", "revised"
    ) == [("Aldmere", at(0), 7.25, False)]
    reasons = collect_values(
        spark.read.parquet(str(tmp_path / "set_aside")), "unusable"
    )
    assert reasons == ["broken_clock", "impossible_temperature", "no_city", "no_time"]


def test_dumps_with_overlapping_offsets_preserve_all_dead_letters(spark, zone):
    for dump in (
        [wire(temperature=1, humidity="damp"), b"{"],
        [wire(temperature=2, humidity="damp"), b"["],
    ):
        append_raw(create_topic_df(spark, dump), zone)
        recovery.redrive_rejects(zone)
    assert collect_values(zone.raw.read(), "temperature") == [1, 2]
    assert collect_values(zone.dead_letters.read(), "value") == [b"[", b"{"]
