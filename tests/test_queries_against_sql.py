"""Every query with DuckDB reference SQL returns the same columns, types and rows as its reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.catalog import load_reference_sql, named_queries
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, create_session

STATEMENTS = load_reference_sql()

# Queries that partition a series, salt a join or split a group when their input is large.
LARGE_DATA_PATH_QUERIES = [
    "commit_rewinds",
    "condition_spells",
    "consumer_backlog",
    "coverage_adjusted_temperature",
    "daily_city_summary",
    "daily_rank_movement",
    "hourly_trend_upsert",
    "ingest_latency",
    "poll_cadence",
    "poll_outages",
    "stream_delivery_check",
    "stream_wind_alerts",
    "stuck_sensor_runs",
    "temperature_outliers",
    "time_weighted_temperature",
    "weather_zones",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, folder_named):
    """Map each selected test to its comparison future. They run concurrently, as one small query leaves most cores idle."""

    def compare_with_reference(name, folder_name="awkward", settings=None):
        data_dir = folder_named(folder_name)
        result_df = named_queries()[name](
            create_session(spark, settings or {}), data_dir
        )
        assert_matches_sql(result_df, data_dir, STATEMENTS[name])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test: pool.submit(compare_with_reference, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, comparisons, name, folder_name):
    comparisons[request.node].result()


@pytest.mark.parametrize("settings", [LARGE_DATA_SETTINGS], ids=["crowded"])
@pytest.mark.parametrize("name", LARGE_DATA_PATH_QUERIES)
def test_large_data_plan_matches_reference_sql(request, comparisons, name, settings):
    comparisons[request.node].result()
