"""Test the five views against hand-computed results, including behaviour that unordered row comparisons miss."""

import pytest

from skyledger.operators import views
from skyledger.schemas import RAW_WEATHER_SCHEMA
from skyledger.sources.dataset import read_table
from skyledger.sources.tables import AppendTable
from tests.support import at, create_df, reading, collect_rows, collect_values


def test_hourly_trend_is_sorted_by_city_and_hour_with_nulls_first(
    crowded_spark, awkward_dir
):
    trend_df = views.hourly_temp_trend(
        read_table(crowded_spark, awkward_dir, "raw_weather")
    )
    sort_keys = [
        [(row[name] is not None, row[name]) for name in ("city", "hour")]
        for row in collect_rows(trend_df)
    ]
    assert sort_keys == sorted(sort_keys)
    assert sort_keys[0][0] == (False, None)


def test_hourly_bucket_includes_its_last_microsecond(spark):
    rows = [
        reading("a", 1, at(seconds=-1e-6)),
        reading("a", 2, at(0)),
        reading("a", 5, at(0.9)),
    ]
    trend_df = views.hourly_temp_trend(create_df(spark, rows))
    assert collect_values(trend_df, "hour", "avg_temp", "min_temp", "max_temp") == [
        (at(-1), 1, 1, 1),
        (at(0), 3.5, 2, 5),
    ]


def test_ranking_uses_exact_unrounded_mean(spark):
    temperatures = {
        "a": [10.004],
        "b": [10.001],
        "c": [0.1, 0.2, 0.3],
        "d": [0.2],
        None: [-0.125],
    }
    rows = [
        reading(city, value)
        for city, values in temperatures.items()
        for value in values
    ]
    ranking_df = views.city_temperature_ranking(create_df(spark, rows))
    assert collect_values(ranking_df, "rank_hottest", "city", "avg_temp") == [
        (1, "a", 10.0),
        (2, "b", 10.0),
        (3, "c", 0.2),
        (3, "d", 0.2),
        (5, None, -0.13),
    ]


def test_condition_percentages_include_nulls(spark):
    summary_df = views.weather_condition_summary(
        create_df(
            spark, [reading(weather_main=condition) for condition in ("Rain", "", None)]
        )
    )
    assert collect_values(summary_df, "weather_main", "percentage") == [
        (None, 33.33),
        ("", 33.33),
        ("Rain", 33.33),
    ]


def test_wind_category_uses_unrounded_mean(spark):
    wind_df = views.wind_analysis(
        create_df(
            spark, [reading("a", wind_speed=2.996), reading("b", wind_speed=None)]
        )
    )
    assert dict(collect_values(wind_df, "avg_wind_speed", "wind_category")) == {
        3.0: "Calm",
        None: "Strong Wind",
    }


def test_null_hourly_humidity_is_classified_as_low(spark):
    points_df = views.humidity_temp_correlation(
        create_df(spark, [reading(humidity=None)])
    )
    assert collect_values(points_df, "avg_humidity", "humidity_category") == [
        (None, "Low Humidity")
    ]


@pytest.mark.parametrize(
    "count, cities", [(0, ""), (2, "ab"), (4, "abbc"), (5, "abbcd"), (9, "abbcde")]
)
def test_latest_ingested_sorts_descending_with_deterministic_tiebreak(
    spark, count, cities
):
    fetches = [
        ("e", None),
        ("c", at(1)),
        ("b", at(1)),
        ("d", None),
        ("a", at(2)),
        ("b", at(1)),
    ]
    raw_df = create_df(
        spark, [reading(city, ingestion_timestamp=time) for city, time in fetches]
    )
    assert (
        "".join(
            row["city"] for row in collect_rows(views.latest_ingested(raw_df, count))
        )
        == cities
    )


def test_registered_views_include_appended_rows_after_refresh(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), RAW_WEATHER_SCHEMA)
    views.register_views(table.read())
    assert all(spark.table(name).isEmpty() for name in views.VIEWS)
    table.append(create_df(spark, [reading("a"), reading("b")]))
    views.refresh_views(spark)
    assert all(
        collect_values(spark.sql(f"SELECT city FROM {name}"), "city") == ["a", "b"]
        for name in views.VIEWS
    )
