"""Models beat their baselines on held-out rows, have no target leakage, and predict from saved artifacts."""

from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal, utc_hour_of_day
from skyledger.models import (
    climate_clusters,
    condition_classifier,
    humidity_imputation,
    rain_forecast,
    sensor_faults,
    temperature_forecast,
)
from skyledger.models.evaluation import HELD_OUT_HOURS
from skyledger.plans.catalog import named_queries
from skyledger.plans.learning import queries
from skyledger.plans.learning.queries import TEST_FROM
from skyledger.schemas import CITIES_SCHEMA
from skyledger.sources.dataset import read_table
from tests.awkward_feed import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    group_rows,
    truncate_to_hour,
    reading,
    collect_rows,
    read_table_rows,
    collect_values,
    write_data_folder,
)

MODEL_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module", params=["sf0.01", "spells"])
def folder(request, folder_named, tmp_path_factory):
    """Return a folder of realistic data, or of edge-case data with most random conditions replaced by weather spells."""
    if request.param != "spells":
        return folder_named(request.param)
    tables = generate_edge_case_tables()
    for index, row in enumerate(tables["raw_weather"]):
        if row["api_timestamp"] and index % 5:
            row["weather_main"] = ("Clouds", "Rain", "Clear")[
                int(row["api_timestamp"].timestamp()) // 25_000 % 3
            ]
    return write_data_folder(tmp_path_factory.mktemp("spells"), tables)


@pytest.fixture(scope="module")
def rows(folder):
    return read_table_rows(folder, "raw_weather")


@pytest.fixture
def raw(spark, folder):
    return read_table(spark, folder, "raw_weather")


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_weather")


def group_by_city_and_hour(rows):
    valid_rows = (
        row for row in rows if row["city"] is not None and row["api_timestamp"]
    )
    return group_rows(
        valid_rows, lambda row: (row["city"], truncate_to_hour(row["api_timestamp"]))
    )


def pair_with_lagged(hourly_values, lag_hours):
    """Pair each test-period value with the value ``lag_hours`` earlier, skipping entries that have none."""
    lagged = {
        (city, hour + timedelta(hours=lag_hours)): value
        for (city, hour), value in hourly_values.items()
    }
    return {
        key: (value, lagged[key])
        for key, value in hourly_values.items()
        if key[1] >= TEST_FROM and key in lagged
    }


def split(rows, target, is_valid_label):
    """Return the training values of ``target`` and the expected imputation output for the remaining rows."""
    train_labels = []
    expected_rows = []
    output_columns = (
        "city",
        "api_timestamp",
        "processing_timestamp",
        "temperature",
        target,
    )
    for row in rows:
        is_labeled = is_valid_label(row[target])
        if is_labeled and not (
            row["api_timestamp"] and row["api_timestamp"].hour in HELD_OUT_HOURS
        ):
            train_labels.append(row[target])
        else:
            expected_rows.append(
                {name: row[name] for name in output_columns}
                | {"row_kind": "test" if is_labeled else "imputed"}
            )
    return train_labels, expected_rows


def assert_reported_metrics(spark, model_dir, model_metric, baseline_metric):
    [report] = collect_rows(spark.read.parquet(str(model_dir / "evaluation")))
    assert (report["model"], report["baseline"]) == pytest.approx(
        (model_metric, baseline_metric)
    )


def test_temperature_forecast_beats_persistence_baseline(spark, raw, rows, tmp_path):
    predictions = collect_rows(
        temperature_forecast.forecast_temperature(raw, TEST_FROM, str(tmp_path))
    )
    hourly_means = {
        key: fmean(row["temperature"] for row in group)
        for key, group in group_by_city_and_hour(rows).items()
    }
    expected = {
        key: pytest.approx(pair)
        for key, pair in pair_with_lagged(hourly_means, 3).items()
    }
    assert {
        (row["city"], row["hour"]): (row["actual"], row["persistence"])
        for row in predictions
    } == expected
    model_mae = fmean(abs(row["predicted"] - row["actual"]) for row in predictions)
    baseline_mae = fmean(abs(row["persistence"] - row["actual"]) for row in predictions)
    assert len(predictions) == len(expected) and model_mae <= 0.9 * baseline_mae
    assert_reported_metrics(spark, tmp_path, model_mae, baseline_mae)


def test_rain_forecast_beats_base_rate_baseline(spark, raw, rows, tmp_path):
    predictions = collect_rows(
        rain_forecast.forecast_rain(raw, TEST_FROM, str(tmp_path))
    )
    hourly_rows = group_by_city_and_hour(
        row for row in rows if row["weather_main"] is not None
    )
    wet_labels = {
        key: any(row["weather_main"] in rain_forecast.WET_CONDITIONS for row in rows)
        for key, rows in hourly_rows.items()
    }
    assert {
        (row["city"], row["hour"]): (row["wet"], row["previous_wet"])
        for row in predictions
    } == pair_with_lagged(wet_labels, 1)
    base_rate = fmean(
        is_wet for (_, hour), is_wet in wet_labels.items() if hour < TEST_FROM
    )
    model_brier = fmean((row["probability"] - row["wet"]) ** 2 for row in predictions)
    baseline_brier = fmean((base_rate - row["wet"]) ** 2 for row in predictions)
    assert (
        all(0 <= row["probability"] <= 1 for row in predictions)
        and model_brier <= 0.8 * baseline_brier
    )
    assert_reported_metrics(spark, tmp_path, model_brier, baseline_brier)


def test_humidity_imputation_beats_mean_baseline(spark, raw, rows, tmp_path):
    result_df = humidity_imputation.impute_humidity(raw, str(tmp_path))
    train_labels, expected_rows = split(
        rows, "humidity", lambda value: value is not None and 0 <= value <= 100
    )
    assert_same_rows(collect_rows(result_df.drop("predicted_humidity")), expected_rows)
    predictions = collect_rows(result_df)
    train_mean = fmean(train_labels)
    test_rows = [row for row in predictions if row["row_kind"] == "test"]
    model_mae = fmean(
        abs(row["predicted_humidity"] - row["humidity"]) for row in test_rows
    )
    baseline_mae = fmean(abs(train_mean - row["humidity"]) for row in test_rows)
    assert (
        all(0 <= row["predicted_humidity"] <= 100 for row in predictions)
        and model_mae <= 0.8 * baseline_mae
    )
    assert_reported_metrics(spark, tmp_path, model_mae, baseline_mae)


def test_condition_classifier_beats_majority_class_baseline(spark, raw, rows, tmp_path):
    result_df = condition_classifier.classify_condition(raw, str(tmp_path))
    train_labels, expected_rows = split(
        rows, "weather_main", lambda value: value is not None
    )
    assert_same_rows(collect_rows(result_df.drop("predicted_main")), expected_rows)
    predictions, [(majority_class, _)] = collect_rows(result_df), Counter(
        train_labels
    ).most_common(1)
    test_rows = [row for row in predictions if row["row_kind"] == "test"]
    model_accuracy = fmean(
        row["predicted_main"] == row["weather_main"] for row in test_rows
    )
    baseline_accuracy = fmean(
        majority_class == row["weather_main"] for row in test_rows
    )
    assert {row["predicted_main"] for row in predictions} <= set(
        train_labels
    ) and model_accuracy > baseline_accuracy
    assert_reported_metrics(spark, tmp_path, model_accuracy, baseline_accuracy)


def test_condition_classifier_stays_near_baseline_on_random_labels(
    spark, awkward, tmp_path
):
    condition_classifier.classify_condition(awkward, str(tmp_path))
    [report] = collect_rows(spark.read.parquet(str(tmp_path / "evaluation")))
    assert report["model"] >= report["baseline"] - 0.03


@pytest.mark.parametrize(
    "forecast, hours_ahead, guess",
    [
        (temperature_forecast.forecast_temperature, 3, "predicted"),
        (rain_forecast.forecast_rain, 1, "probability"),
    ],
)
def test_forecast_does_not_leak_future_data(
    awkward, tmp_path, forecast, hours_ahead, guess
):
    def collect_forecasts(df, name):
        made_before_change = F.col("hour") < timestamp_literal(
            change_time + timedelta(hours=hours_ahead)
        )
        predictions_df = forecast(df, TEST_FROM, str(tmp_path / name))
        return collect_rows(
            predictions_df.filter(made_before_change).select("city", "hour", guess)
        )

    change_time = TEST_FROM + timedelta(hours=5)
    is_future = F.col("api_timestamp") >= timestamp_literal(change_time)
    overrides = {"temperature": 30.0, "humidity": 99, "weather_main": "Snow"}
    changed_columns = {
        name: F.when(is_future & F.isnotnull(name), value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    original_forecasts = collect_forecasts(awkward, "original")
    assert original_forecasts
    assert_same_rows(
        collect_forecasts(awkward.withColumns(changed_columns), "changed"),
        original_forecasts,
    )


@pytest.mark.parametrize(
    "impute, hidden",
    [
        (humidity_imputation.impute_humidity, {"humidity": 3}),
        (
            condition_classifier.classify_condition,
            {"weather_main": "Hail", "weather_description": "hail"},
        ),
    ],
)
def test_imputation_does_not_leak_held_out_labels(awkward, tmp_path, impute, hidden):
    is_held_out = utc_hour_of_day(F.col("api_timestamp")).isin(*HELD_OUT_HOURS)
    changed_df = awkward.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in hidden.items()
        }
    )
    input_dfs = {"original": awkward, "changed": changed_df}
    results = [
        collect_rows(impute(df, str(tmp_path / name)).drop("row_kind", *hidden))
        for name, df in input_dfs.items()
    ]
    assert all(list(row.values())[-1] is not None for row in results[0])
    assert_same_rows(*results)


def test_climate_clusters_are_compact_and_saved_model_assigns_nearest_centroid(
    raw, rows, tmp_path
):
    assignments = collect_rows(
        climate_clusters.cluster_cities_by_climate(raw, str(tmp_path))
    )
    features = {
        row["city"]: [row[name] for name in climate_clusters.FEATURES]
        for row in assignments
    }
    expected = {}
    for city, group in group_rows(rows, lambda row: row["city"]).items():
        sensor_values = [
            [row[name] for row in group if row[name] is not None]
            for name in sensor_faults.SENSORS
        ]
        if city is not None and len(group) >= 24 and all(sensor_values):
            expected[city] = pytest.approx([fmean(values) for values in sensor_values])
    assert features == expected

    points, labels = np.array(list(features.values())), np.array(
        [row["cluster"] for row in assignments]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(5)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]
    assert [row["distance"] for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95 and (
        assigned_distances**2
    ).sum() <= (points**2).sum() / 2

    predictions_df = climate_clusters.predict(
        climate_clusters.climate_features(raw), str(tmp_path)
    )
    assert dict(collect_values(predictions_df, "city", "cluster")) == dict(
        zip(features, distances.argmin(axis=0))
    )


def test_fewer_distinct_climates_produce_fewer_clusters(spark, tmp_path):
    two_climates_df = create_df(
        spark,
        [
            reading(city, temperature)
            for city, temperature in (("a", 1), ("b", 1), ("c", 9))
        ]
        * 24,
    )
    clusters_df = climate_clusters.cluster_cities_by_climate(
        two_climates_df, str(tmp_path)
    )
    assert collect_values(clusters_df, "city", "cluster", "distance") == [
        ("a", 0, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]


def test_flags_station_faults_but_not_regional_front_in_new_data(spark, tmp_path):
    def simulate_reading(city, hour, temp_offset=0.0, **faults):
        temperature = (
            3 * city_names.index(city)
            + 4 * np.sin(hour / 4)
            + temp_offset
            + rng.normal(0, 0.5)
        )
        defaults = {"humidity": int(rng.normal(70, 4)), "wind_speed": rng.uniform(2, 5)}
        return reading(city, temperature, at(hour), **(defaults | faults))

    rng = np.random.default_rng(2)
    city_names = "abcde"
    cities_df = create_df(
        spark, [{"city": city, "region": "Coast"} for city in city_names], CITIES_SCHEMA
    )
    train_rows = [
        simulate_reading(city, hour) for city in city_names for hour in range(75)
    ]
    test_rows = [
        simulate_reading(city, hour, temp_offset=-15 * (hour == 90))
        for city in city_names
        for hour in range(75, 100)
    ]
    test_rows += [
        simulate_reading("a", 80.5, temp_offset=15),
        simulate_reading("b", 81.5, humidity=15),
        simulate_reading("c", 82.5, wind_speed=-1.0),
    ]
    sensor_faults.train(
        sensor_faults.regional_residuals(create_df(spark, train_rows), cities_df),
        str(tmp_path),
    )
    scored_df = sensor_faults.predict(
        sensor_faults.regional_residuals(create_df(spark, test_rows), cities_df),
        str(tmp_path),
    )
    flagged = collect_values(scored_df.filter("likely_fault"), "city", "suspect")
    assert flagged == [("a", "temperature"), ("b", "humidity"), ("c", "wind_speed")]


def test_every_distinct_reading_gets_a_fault_score(spark, folder, rows):
    key_columns = ("city", "api_timestamp", *sensor_faults.SENSORS)
    scored_rows = collect_rows(queries.sensor_fault_scores(spark, folder))
    valid_rows = (
        row for row in rows if row["city"] is not None and row["api_timestamp"]
    )
    poll_counts = Counter(
        tuple(row[name] for name in key_columns) for row in valid_rows
    )
    assert {
        tuple(row[name] for name in key_columns): row["polls"] for row in scored_rows
    } == poll_counts
    assert all(0 <= row["fault_score"] < np.inf for row in scored_rows)
    assert all(row["likely_fault"] for row in scored_rows if row["temperature"] > 200)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_rows(named_queries()[name](spark, empty_dir)) == []
