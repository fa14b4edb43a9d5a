"""Check queries with no exact SQL reference, such as estimates and samples, against brute-force results."""

import json
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest

from skyledger.operators import estimates, scatter
from skyledger.plans.catalog import load_reference_sql, named_queries
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    group_rows,
    truncate_to_hour,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_values,
)


@pytest.fixture(scope="module")
def raw(data_dir):
    return read_table_rows(data_dir, "raw_weather")


def collect_results_by(key, query_name, spark, data_dir):
    rows = collect_rows(named_queries()[query_name](spark, data_dir))
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_quantiles(row, values, probabilities, rank_error):
    """Assert that each quantile is an input value whose rank is within tolerance of the exact rank."""
    sorted_values = sorted(values)
    tolerance = rank_error * len(values) + 1
    assert row["readings"] == len(values)
    assert [row[name] for name in probabilities] == sorted(
        row[name] for name in probabilities
    )
    for name, probability in probabilities.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_temperature_quantiles(spark, data_dir, raw):
    actual = collect_results_by("city", "approx_temperature_quantiles", spark, data_dir)
    rows_by_city = group_rows(raw, lambda row: row["city"])
    assert actual.keys() == rows_by_city.keys()
    for city, rows in rows_by_city.items():
        temperatures = [row["temperature"] for row in rows]
        assert_quantiles(
            actual[city], temperatures, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.01
        )


def test_latency_quantiles(spark, data_dir, raw):
    valid_rows = [row for row in raw if row["api_timestamp"]]
    rows_by_hour = group_rows(
        valid_rows, lambda row: truncate_to_hour(row["processing_timestamp"])
    ) | group_rows(valid_rows, lambda row: None)
    actual = collect_results_by("hour", "approx_latency_quantiles", spark, data_dir)
    assert actual.keys() == rows_by_hour.keys()
    for hour, rows in rows_by_hour.items():
        latencies = [
            (row["processing_timestamp"] - row["api_timestamp"]).total_seconds()
            for row in rows
        ]
        assert_quantiles(
            actual[hour], latencies, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.002
        )


def test_daily_and_cumulative_distinct_measurements(spark, data_dir, raw):
    valid_rows = (
        row for row in raw if row["city"] is not None and row["api_timestamp"]
    )
    rows_by_day = group_rows(valid_rows, lambda row: row["processing_timestamp"].date())
    actual = collect_results_by("day", "approx_distinct_measurements", spark, data_dir)
    cumulative_measurements = set()
    assert actual.keys() == rows_by_day.keys()
    for day in sorted(rows_by_day):
        measurements = {(row["city"], row["api_timestamp"]) for row in rows_by_day[day]}
        cumulative_measurements |= measurements
        assert actual[day] == {
            "day": day,
            "polls": len(rows_by_day[day]),
            "measurements": approx_count(len(measurements)),
            "cities": approx_count(len({city for city, _ in measurements})),
            "measurements_to_date": approx_count(len(cumulative_measurements)),
        }


def test_daily_sketches_estimate_distinct_count_for_date_range(spark, data_dir, raw):
    start_date = date(2025, 10, 24)
    end_date = date(2025, 10, 25)
    rows_in_range = (
        row
        for row in raw
        if start_date <= row["processing_timestamp"].date() <= end_date
        and row["api_timestamp"]
    )
    polls = [
        (row["city"], row["api_timestamp"])
        for row in rows_in_range
        if row["city"] is not None
    ]
    sketches_df = estimates.daily_sketches(read_table(spark, data_dir, "raw_weather"))
    result_df = estimates.distinct_between(sketches_df, start_date, end_date)
    assert collect_values(result_df, "polls", "measurements") == [
        (len(polls), approx_count(len(set(polls))))
    ]


def test_scatter_sample_is_representative_of_each_category(spark, data_dir):
    columns = ("city", "hour", "avg_temp", "avg_humidity")
    points = (
        run_sql(data_dir, load_reference_sql()["humidity_temp_correlation"])
        .drop_null()
        .to_pylist()
    )
    populations = group_rows(points, lambda row: row["humidity_category"])
    samples = group_rows(
        collect_rows(named_queries()["scatter_sample"](spark, data_dir)),
        lambda row: row["humidity_category"],
    )
    assert samples.keys() == populations.keys()
    for category, population in populations.items():
        sample = samples[category]
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, min(500, len(population)) + 1)
        )
        assert {row["population"] for row in sample} == {len(population)}
        sample_points, population_points = (
            {tuple(row[name] for name in columns) for row in rows}
            for rows in (sample, population)
        )
        assert len(sample_points) == len(sample) and sample_points <= population_points
        sample_temps, all_temps = (
            sorted(row["avg_temp"] for row in rows) for rows in (sample, population)
        )
        cdf_diffs = (
            bisect_right(sample_temps, temp) / len(sample_temps)
            - bisect_right(all_temps, temp) / len(all_temps)
            for temp in all_temps
        )
        assert max(map(abs, cdf_diffs)) <= 0.12


def test_seeded_sample_is_independent_of_row_order(spark, awkward_dir):
    def collect_sample(df, seed):
        return collect_values(
            scatter.scatter_sample(df, 20, seed),
            "humidity_category",
            "sample_no",
            "city",
            "hour",
        )

    raw_df = read_table(spark, awkward_dir, "raw_weather")
    assert (
        collect_sample(raw_df.repartition(5), seed=1)
        == collect_sample(raw_df, seed=1)
        != collect_sample(raw_df, seed=2)
    )


def test_compaction_keeps_distinct_rows_per_day(spark, data_dir, raw):
    rows_by_day = group_rows(
        raw, lambda row: row["api_timestamp"] and row["api_timestamp"].date()
    )
    actual = collect_results_by("day", "compact_raw_by_day", spark, data_dir)
    assert all(row["file_count"] >= 1 for row in actual.values())
    assert {
        day: (row["rows_in"], row["rows_out"], row["cities"])
        for day, row in actual.items()
    } == {
        day: (
            len(rows),
            len({tuple(row.values()) for row in rows}),
            len({row["city"] for row in rows} - {None}),
        )
        for day, rows in rows_by_day.items()
    }


def test_replayed_messages_are_plain_json_and_decode_to_source_rows(
    spark, data_dir, raw
):
    def to_json_value(value):
        return (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value
        )

    actual = collect_rows(named_queries()["encode_messages"](spark, data_dir))
    for row in actual:
        payload = json.loads(row.pop("value"))
        assert list(payload.items()) == [
            (name, to_json_value(value)) for name, value in row.items()
        ]
    assert_same_rows(
        actual, [{name: row[name] for name in OBSERVATION_SCHEMA.names} for row in raw]
    )
