"""Boundary and edge case tests for the column functions."""

import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.functions import categories, exact, meteorology, times, values
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tests.support import create_df, collect_rows, collect_values


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def assert_maps(spark, column_func, input_type, cases):
    """Assert that ``column_func`` maps each key of ``cases`` to its expected value."""
    input_df = create_df(
        spark, [{"given": value} for value in cases], build_schema(given=input_type)
    )
    results = collect_rows(input_df.select(column_func(F.col("given")).alias("result")))
    assert dict(zip(cases, (row["result"] for row in results))) == cases


def test_round2_rounds_half_away_from_zero(spark):
    assert_maps(
        spark,
        exact.round2,
        DOUBLE,
        {1.005: 1.01, -0.125: -0.13, 2.675: 2.68, 2.996: 3.0, None: None},
    )


def test_value_range_rounds_after_subtracting(spark):
    assert_maps(
        spark,
        lambda minimum: exact.value_range(F.lit(2.006), minimum),
        DOUBLE,
        {1.004: 1.0, 1.001: 1.01},
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_exact_mean_returns_nearest_double(spark, partitions):
    rng = random.Random(1)
    groups = {
        group_id: [
            round(rng.uniform(-40, 40), rng.choice([0, 2, 2, 3, 9, 14]))
            for _ in range(rng.randint(1, 30))
        ]
        for group_id in range(200)
    }
    rows = [
        {"group": group_id, "value": value}
        for group_id, samples in groups.items()
        for value in [*samples, None]
    ]
    readings_df = create_df(
        spark, rows, build_schema(group=LONG, value=DOUBLE)
    ).repartition(partitions)
    means_df = readings_df.groupBy("group").agg(exact.exact_mean("value").alias("mean"))
    expected = [
        (key, float(sum(Fraction(str(v)) for v in group) / len(group)))
        for key, group in groups.items()
    ]
    assert collect_values(means_df, "group", "mean") == expected


def test_exact_mean_handles_extreme_values(spark):
    readings_df = create_df(
        spark,
        [{"value": 1e30}, {"value": 3e30}, {"value": 0.001}],
        build_schema(value=DOUBLE),
    )
    assert readings_df.agg(exact.exact_mean("value")).first()[0] == pytest.approx(
        4e30 / 3
    )


def test_wind_categories(spark):
    cases = {
        -1.0: "Calm",
        2.996: "Calm",
        3.0: "Light Breeze",
        8.0: "Moderate Wind",
        14.0: "Strong Wind",
    }
    assert_maps(spark, categories.wind_category, DOUBLE, cases | {None: "Strong Wind"})


def test_humidity_categories(spark):
    cases = {
        49.5: "Low Humidity",
        50.0: "Moderate Humidity",
        79.97: "Moderate Humidity",
        80.0: "High Humidity",
    }
    assert_maps(
        spark, categories.humidity_category, DOUBLE, cases | {None: "Low Humidity"}
    )


def test_hour_and_day_functions_use_utc(spark):
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 999999)
    before_two = utc(2025, 10, 26, 1, 59, 59, 999999)
    hour_cases = {
        before_epoch: utc(1969, 12, 31, 23),
        before_two: utc(2025, 10, 26, 1),
        None: None,
    }
    assert_maps(spark, times.hour_bucket, TIMESTAMP, hour_cases)
    assert_maps(
        spark,
        times.utc_day,
        TIMESTAMP,
        {before_epoch: date(1969, 12, 31), before_two: date(2025, 10, 26)},
    )
    assert_maps(
        spark, times.utc_hour_of_day, TIMESTAMP, {before_epoch: 23, before_two: 1}
    )


def test_zero_and_out_of_range_epoch_seconds_become_null(spark):
    valid_cases = {
        -1.0: utc(1969, 12, 31, 23, 59, 59),
        1.5: utc(1970, 1, 1, 0, 0, 1, 500000),
    }
    invalid_cases = dict.fromkeys([0.0, None, 253402300800.0, -62135596801.0, 1e30])
    assert_maps(spark, times.epoch_to_timestamp, DOUBLE, valid_cases | invalid_cases)


def test_format_iso_includes_microseconds_and_utc_offset(spark):
    cases = {
        utc(2025, 10, 21, 14, 5, 0, 250000): "2025-10-21T14:05:00.250000+00:00",
        utc(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
        utc(1, 1, 1): "0001-01-01T00:00:00.000000+00:00",
        None: None,
    }
    assert_maps(spark, times.format_iso, TIMESTAMP, cases)


def test_parse_iso_handles_dst_transitions(spark):
    cases = {
        "2025-10-26T01:30:00": utc(2025, 10, 25, 23, 30),
        "2025-10-26T02:30:00": utc(2025, 10, 26, 0, 30),
        "2025-10-26T03:30:00.5": utc(2025, 10, 26, 2, 30, 0, 500000),
        "2025-03-30T02:30:00": utc(2025, 3, 30, 1, 30),
        "2025-10-26T02:30:00Z": utc(2025, 10, 26, 2, 30),
        "2025-10-26T02:30:00-03:30": utc(2025, 10, 26, 6),
        "2025-10-26T12:00Z": utc(2025, 10, 26, 12),
        "2025-10-26T12:00+02:00": utc(2025, 10, 26, 10),
        "20251026T120000Z": utc(2025, 10, 26, 12),
        "20251026T1230-0130": utc(2025, 10, 26, 14),
        "2025-10-26T12:00:00,5Z": utc(2025, 10, 26, 12, 0, 0, 500000),
        "2025-10-26T12": utc(2025, 10, 26, 11),
        "2025-1026T12:00Z": None,
        "2025-10-26T12:60Z": None,
    }
    invalid_cases = dict.fromkeys(
        ["2025-02-30T00:00:00", "2025-10-26", "now", "", "2025-10-26T02:30:00\n"]
    )
    assert_maps(
        spark,
        lambda text: times.parse_iso(text, "Europe/Berlin"),
        STRING,
        cases | invalid_cases,
    )


def test_parse_iso_rejects_unknown_time_zone(spark):
    with pytest.raises(ValueError, match="Mars/Olympus"):
        times.parse_iso(F.col("text"), "Mars/Olympus")


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2025, 10, 26))


def test_parse_number_accepts_only_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        ["", " 7", "7d", "0x10", "6,4", "NaN", "Infinity", "1e999", "true"]
    )
    assert_maps(
        spark,
        values.parse_number,
        STRING,
        {"7.5": 7.5, "-.5": -0.5, "1e1": 10.0} | invalid_cases,
    )


def test_parse_integer_accepts_only_whole_numbers_in_int64_range(spark):
    cases = {
        "61": 61,
        "61.0": 61,
        str(2**63 - 1): 2**63 - 1,
        "61.5": None,
        str(2**63): None,
        "": None,
    }
    cases |= {
        "1e2": 100,
        "-6100e-2": -61,
        "6.1E1": 61,
        "0e-999999999999": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
        None: None,
    }
    cases |= dict.fromkeys(
        [
            "615e-1",
            "1e19",
            "1e999999999",
            "1e-999999999",
            f"61.{'0' * 60}1",
            f"{2**63}.0",
            "0x10",
        ]
    )
    assert_maps(spark, values.parse_integer, STRING, cases)


def test_dew_point_and_apparent_temperature_match_published_values(spark):
    temp_and_humidity = (F.lit(20.0), F.lit(50.0))
    dew_point, apparent_temp, zero_humidity_dew_point = (
        spark.range(1)
        .select(
            meteorology.dew_point(*temp_and_humidity),
            meteorology.apparent_temperature(*temp_and_humidity, F.lit(0.0)),
            meteorology.dew_point(F.lit(20.0), F.lit(0.0)),
        )
        .first()
    )
    assert (dew_point, apparent_temp) == pytest.approx((9.3, 19.8), abs=0.1)
    assert zero_humidity_dew_point is None
