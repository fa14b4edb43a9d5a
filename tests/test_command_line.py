"""End-to-end tests that chain CLI commands into typical operator workflows."""

from pathlib import Path

import pytest

from skyledger.cli import COMMANDS, main
from skyledger.plans.catalog import named_queries
from skyledger.sources.dataset import read_table, table_path
from skyledger.sources.response_files import land_responses
from skyledger.sources.topics import open_topic
from tests.support import assert_same_rows, collect_rows, collect_values


def run(command, *names, **options):
    flags = (
        f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
        for name, value in options.items()
    )
    main([command, *names, *flags])


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a command and reads its full output as a DataFrame."""

    def run_with_output(command, *names, **options):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        run(command, *names, **options, output=output_path)
        return spark.read.parquet(str(output_path))

    return run_with_output


@pytest.fixture(scope="module")
def site(spark, awkward_dir, tmp_path_factory):
    """Publish and ingest the API responses, then return the response, topic and landing zone paths."""
    root = tmp_path_factory.mktemp("site")
    responses, topic, zone = (root / name for name in ("responses", "topic", "zone"))
    land_responses(read_table(spark, awkward_dir, "api_responses"), str(responses))
    run(
        "publish",
        responses=responses,
        topic=topic,
        failures=root / "failed",
        progress=root / "published",
        drain=True,
    )
    run("create-table", zone=zone, table="site_weather")
    run("ingest", topic=topic, zone=zone, progress=root / "ingested", drain=True)
    return {"responses": responses, "topic": topic, "zone": zone}


def test_row_counts_match_across_catalog_ledger_and_views(spark, site, result_of):
    row_count = spark.table("site_weather").count()
    statement = "SELECT sum(occurrence_count) AS total FROM weather_condition_summary"
    assert row_count > 0
    assert collect_values(result_of("status", zone=site["zone"]), "rows_written") == [
        row_count
    ]
    assert collect_values(
        result_of("sql", zone=site["zone"], statement=statement), "total"
    ) == [row_count]


def test_restore_rebuilds_table_from_export(spark, site, tmp_path, result_of):
    run("export", zone=site["zone"], target=tmp_path / "exports")
    run("restore", csv=tmp_path / "exports" / "raw_weather", zone=tmp_path / "zone")
    assert len({path.parent for path in tmp_path.glob("exports/*/*.csv")}) == 6
    restored_df = result_of(
        "sql", zone=tmp_path / "zone", statement="SELECT * FROM raw_weather"
    )
    assert_same_rows(
        collect_rows(restored_df), collect_rows(spark.table("site_weather").distinct())
    )


def test_derived_tables(spark, site, awkward_dir, tmp_path, result_of):
    zone, [processed_at] = site["zone"], set(
        collect_values(spark.table("site_weather"), "processing_timestamp")
    )
    run("compact", zone=zone, target=tmp_path / "days", day="2025-10-24")
    run(
        "curate",
        zone=zone,
        target=tmp_path / "curated",
        cities=table_path(awkward_dir, "cities"),
    )
    trend_df = result_of(
        "upsert-trend", zone=zone, target=tmp_path / "trend", day=processed_at.date()
    )
    assert [path.name for path in tmp_path.glob("days/day=*")] == ["day=2025-10-24"]
    assert (tmp_path / "curated" / "measurements").is_dir()
    assert (
        sum(collect_values(trend_df, "readings")) == spark.table("site_weather").count()
    )


def test_append_backfill_redrive_and_salvage_workflow(awkward_dir, tmp_path, result_of):
    def count_raw_rows():
        return collect_rows(
            result_of(
                "sql", zone=zone, statement="SELECT count(*) AS n FROM raw_weather"
            )
        )[0]["n"]

    zone = tmp_path / "zone"
    topic = table_path(awkward_dir, "topic_messages")
    run("append", topic=topic, zone=zone, load_id="dump")
    count_after_append = count_raw_rows()
    run("backfill", topic=topic, zone=zone)
    assert count_raw_rows() == count_after_append
    run("redrive", zone=zone)
    count_after_redrive = count_raw_rows()
    run(
        "salvage",
        lines=table_path(awkward_dir, "export_lines"),
        zone=zone,
        quarantine=tmp_path / "quarantine",
    )
    assert count_after_append < count_after_redrive < count_raw_rows()


def test_live_table_reflects_landing_table(spark, site, tmp_path, result_of):
    run(
        "live",
        "city-ranking",
        **site,
        target=tmp_path / "table",
        progress=tmp_path / "progress",
        drain=True,
    )
    reading_counts = collect_values(
        result_of("show", "city-ranking", target=tmp_path / "table"), "readings"
    )
    assert sum(reading_counts) == spark.table("site_weather").count()


def test_responses_published_long_after_fetch_count_as_undelivered(
    spark, site, tmp_path, result_of
):
    run(
        "live",
        "delivery-check",
        **site,
        target=tmp_path / "table",
        progress=tmp_path / "progress",
        drain=True,
    )
    delivery_counts = collect_values(
        result_of("show", "delivery-check", target=tmp_path / "table"), "deliveries"
    )
    assert (
        delivery_counts
        == [0] * open_topic(spark, str(site["topic"])).read_messages().count()
    )


def test_train_and_predict_scores_every_row(spark, site, tmp_path, result_of):
    run("train", "humidity", zone=site["zone"], model=tmp_path)
    predictions_df = result_of("predict", "humidity", zone=site["zone"], model=tmp_path)
    assert (
        predictions_df.dropna(subset="predicted_humidity").count()
        == spark.table("site_weather").count()
    )


def test_named_query_accepts_only_declared_parameters(awkward_dir, result_of):
    period_args = ("--set=start=2036-01-01T00:00Z", "--set=end=2037-01-01T00:00Z")
    assert collect_values(
        result_of("query", "ranking_for_period", *period_args, data=awkward_dir),
        "readings",
    ) == [1]
    with pytest.raises(SystemExit, match="takes start, end"):
        run("query", "ranking_for_period", "--set=from=2036-01-01", data=awkward_dir)


def test_every_query_is_documented_and_lists_its_parameters(spark):
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name in named_queries():
        assert f"`{name}`" in query_docs
        with pytest.raises(SystemExit, match=f"{name} takes"):
            run("query", name, "--set=unknown=1", data="unused")


def test_export_from_missing_zone_fails_without_writing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no landing table"):
        run("export", zone=tmp_path / "mistyped", target=tmp_path / "exports")
    assert list(tmp_path.iterdir()) == []


def test_live_job_reports_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="wind-alerts needs --topic"):
        run("live", "wind-alerts", target=tmp_path, progress=tmp_path)


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        run(name, help=True)
    assert f"skyledger {name}" in capsys.readouterr().out
