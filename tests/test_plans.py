"""Tests for the physical plan properties that determine query cost on large tables."""

import re
from functools import partial, reduce

import pytest
from pyspark.sql import DataFrame

from skyledger.jobs.stored_views import store_views
from skyledger.operators.messages import get_accepted_messages, decode_messages
from skyledger.operators.views import VIEWS
from skyledger.plans.catalog import named_queries
from skyledger.plans.sandbox import create_catalog_table
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.dataset import read_table
from tests.support import get_physical_plan

QUERIES = named_queries()

# The JVM does not JIT-compile methods above this size, however often they run.
MAX_CODEGEN_METHOD_BYTES = 8000

COLUMNS_READ = {
    "hourly_temp_trend": {"city", "temperature", "api_timestamp"},
    "weather_condition_summary": {"city", "weather_main", "weather_description"},
    "city_temperature_ranking": {"city", "temperature"},
    "wind_analysis": {"city", "wind_speed"},
    "humidity_temp_correlation": {"city", "temperature", "humidity", "api_timestamp"},
}


def get_executed_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", VIEWS)
def test_view_prunes_columns_and_aggregates_before_shuffle(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == COLUMNS_READ[name]
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("city_temperature_ranking", 1),
        ("weather_condition_summary", 1),
        ("daily_rank_movement", 1),
        ("scatter_sample", 1),
        ("smoothed_temperature", 1),
        ("register_views", len(VIEWS)),
    ],
)
def test_plan_branches_reuse_scan(spark, awkward_dir, name, scans):
    assert (
        get_executed_plan(QUERIES[name](spark, awkward_dir)).count("Scan parquet")
        == scans
    )


@pytest.mark.parametrize(
    "names, scans", [(["city_temperature_ranking"], 1), (list(VIEWS), 3)]
)
def test_stored_views_with_same_grouping_reuse_scan(spark, awkward_dir, names, scans):
    table_name = create_catalog_table(
        read_table(spark, awkward_dir, "raw_weather")
    ).catalog_name
    reader_session = spark.newSession()
    store_views(spark, table_name)
    view_dfs = (
        reader_session.table(table_name.replace("raw_weather", name)) for name in names
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    )
    assert get_executed_plan(union_df).count("Scan parquet") == scans


@pytest.mark.parametrize(
    "name, column",
    [
        ("ranking_for_period", "api_timestamp"),
        ("latest_ingested", "ingestion_timestamp"),
        ("topic_table_reconciliation", "ingestion_timestamp"),
    ],
)
def test_time_range_filter_is_pushed_down(spark, awkward_dir, name, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column},",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_validation_runs_in_single_jvm_pass(spark, awkward_dir):
    accepted_df = get_accepted_messages(
        decode_messages(read_table(spark, awkward_dir, "topic_messages"))
    )
    plan = get_physical_plan(accepted_df.select(*OBSERVATION_SCHEMA.names))
    assert plan.count("from_json(StructField(city") == 1
    assert not re.search("Exchange|Python|json_object_keys|jsonObjectKeys", plan)


def test_validation_codegen_stays_within_jit_method_size_limit(spark, awkward_dir):
    decoded_df = decode_messages(read_table(spark, awkward_dir, "topic_messages"))
    for df in (
        decoded_df,
        get_accepted_messages(decoded_df).select(*OBSERVATION_SCHEMA.names),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) <= MAX_CODEGEN_METHOD_BYTES


def test_sample_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        get_physical_plan(QUERIES["scatter_sample"](spark, awkward_dir)),
    )
