"""Operators respect their parameters and return the same results however the work is partitioned."""

import pytest

from skyledger.operators import conditions, offsets, regions, smoothing
from skyledger.plans.catalog import load_reference_sql
from skyledger.schemas import CITIES_SCHEMA
from skyledger.sources.dataset import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    group_rows,
    reading,
    collect_rows,
    collect_values,
)

STATEMENTS = load_reference_sql()


@pytest.mark.parametrize(
    "operator",
    [regions.city_pair_correlation, regions.weather_zones, regions.city_stand_ins],
)
def test_region_operators_match_sql_with_small_tiles(spark, data_dir, operator):
    raw_df = read_table(spark, data_dir, "raw_weather")
    cities_df = read_table(spark, data_dir, "cities")
    assert_matches_sql(
        operator(raw_df, cities_df, cities_per_tile=3),
        data_dir,
        STATEMENTS[operator.__name__],
    )


def test_moments_aggregate_over_long_history_and_ties_break_by_name(spark):
    days = {
        "a": range(200),
        "b": range(90, 200),
        "c": range(0, 200, 2),
        "d": range(200),
        "flat": range(200),
    }
    coefficients = {
        "a": (1, 0),
        "b": (1, 5),
        "c": (1, -2),
        "d": (-1, 0),
        "flat": (0, 3),
    }
    raw_df = create_df(
        spark,
        [
            reading(c, day % 5 * coefficients[c][0] + coefficients[c][1], at(24 * day))
            for c in days
            for day in days[c]
        ],
    )
    cities_df = create_df(
        spark, [{"city": city, "region": "r"} for city in days], CITIES_SCHEMA
    )
    result_df = regions.city_stand_ins(
        raw_df, cities_df, count=4, cities_per_tile=2
    ).filter("city = 'a'")
    columns = (
        "stand_in_rank",
        "stand_in",
        "shared_hours",
        "correlation",
        "mean_difference",
    )
    expected = [
        (1, "b", 110, 1.0, -5.0),
        (2, "c", 100, 1.0, 2.0),
        (3, "d", 200, -1.0, 4.0),
    ]
    assert_same_rows(
        collect_rows(result_df.select(*columns)),
        [dict(zip(columns, row)) for row in expected],
    )


def test_consumer_backlog_matches_sql_with_small_blocks(spark, data_dir):
    messages_df = read_table(spark, data_dir, "topic_messages")
    commits_df = read_table(spark, data_dir, "offset_commits")
    backlog_df = offsets.consumer_backlog(messages_df, commits_df, block_bits=4)
    assert_matches_sql(backlog_df, data_dir, STATEMENTS["consumer_backlog"])


@pytest.mark.parametrize("half_life_hours", [0.001, 0.05, 500])
def test_smoothing_matches_recurrence_for_any_half_life(
    spark, awkward_dir, half_life_hours
):
    actual = collect_rows(
        smoothing.smoothed_temperature(
            read_table(spark, awkward_dir, "raw_weather"), half_life_hours
        )
    )
    expected = []
    for rows in group_rows(actual, lambda row: row["city"]).values():
        smoothed, prev_timestamp = 0.0, None
        for row in sorted(rows, key=lambda row: row["api_timestamp"]):
            timestamp = row["api_timestamp"]
            decay = (
                0.5
                ** (
                    (timestamp - prev_timestamp).total_seconds()
                    / 3600
                    / half_life_hours
                )
                if prev_timestamp
                else 0.0
            )
            smoothed = decay * smoothed + (1 - decay) * row["temperature"]
            prev_timestamp = timestamp
            expected.append(row | {"smoothed": smoothed})
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "hours_ahead, after_rain", [(1, "Snow"), (4, "Rain"), (7, "Snow")]
)
def test_condition_forecast_supports_any_horizon(spark, hours_ahead, after_rain):
    alternating_df = create_df(
        spark,
        [
            reading(time=at(hour), weather_main=("Rain", "Snow")[hour % 2])
            for hour in range(5)
        ],
    )
    forecast_df = conditions.forecast_condition_probabilities(
        alternating_df, hours_ahead
    ).filter("from_main = 'Rain'")
    assert collect_values(forecast_df, "to_main", "probability") == [(after_rain, 1.0)]
