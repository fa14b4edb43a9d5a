"""Test helpers for building small inputs and comparing results."""

import io
import json
import math
import uuid
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from skyledger.operators.scaling.thresholds import BROADCAST_SETTING, GROUP_ROWS_SETTING
from skyledger.schemas import RAW_WEATHER_SCHEMA, TOPIC_MESSAGES_SCHEMA
from skyledger.sources.dataset import TABLE_SCHEMAS, table_path

NOON = datetime(2025, 10, 24, 12, tzinfo=UTC)

ABSENT = object()

# Force small inputs through the large-data code paths: no broadcasts, a low group size limit and many partitions.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "0",
    GROUP_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def create_session(spark, settings):
    """Create a Spark session with isolated temporary views and configuration."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def at(hours=0.0, minutes=0.0, seconds=0.0):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def reading(city="Aldmere", temperature=7.25, time=NOON, **changes):
    """Build a landing table row, ingested one minute after its event time and processed one second later."""
    row = {
        "city": city,
        "temperature": float(temperature),
        "humidity": 64,
        "weather_main": "Clouds",
        "weather_description": "thin cloud",
        "wind_speed": 3.5,
        "api_timestamp": time,
        "ingestion_timestamp": (time or NOON) + timedelta(seconds=60),
        "processing_timestamp": (time or NOON) + timedelta(seconds=61),
    }
    return row | changes


# Synthetic data: duplicates, null and empty keys, missing readings, and values that don't fit a scale-2 decimal.
EDGE_CASE_READINGS = [
    *[reading(None, 1.005, weather_main=None)] * 2,
    reading(None, 2, time=None, wind_speed=0.125),
    reading("", -3, humidity=None, wind_speed=None, weather_description=""),
    reading("silent") | {"temperature": None},
    reading("huge", 1e30, wind_speed=1e30),
    reading("huge", 3e30),
    reading("huge", 4, time=at(1)),
]


def wire(row=None, **changes):
    """Serialize a row to JSON message bytes, applying field overrides and omitting ``ABSENT`` fields."""
    fields = (row or reading()) | {"processing_timestamp": ABSENT} | changes
    payload = {key: value for key, value in fields.items() if value is not ABSENT}
    return json.dumps(payload, default=datetime.isoformat).encode()


def message(offset, value, time=NOON, partition=0):
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "broker_timestamp": time,
        "value": value,
    }


def body(**changes):
    """Build a JSON API response body, applying field overrides and omitting ``ABSENT`` fields."""
    fields = {
        "main": {"temp": 7.25, "humidity": 64},
        "weather": [{"main": "Clouds", "description": "thin cloud"}],
        "wind": {"speed": 3.5},
        "dt": int(NOON.timestamp()),
    }
    return json.dumps(
        {key: value for key, value in (fields | changes).items() if value is not ABSENT}
    )


def response(
    response_id, text, status=200, city="Aldmere", time=NOON + timedelta(seconds=60)
):
    return {
        "response_id": response_id,
        "city": city,
        "status_code": status,
        "body": text,
        "fetched_at": time,
    }


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=RAW_WEATHER_SCHEMA):
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_topic_df(spark, values):
    """Create a DataFrame of topic messages with consecutive offsets starting at 0."""
    return create_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        TOPIC_MESSAGES_SCHEMA,
    )


def write_data_folder(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(data_dir, name)
        )
    return str(data_dir)


def write_stream_file(source_dir, rows, schema):
    """Add a Parquet file to a streaming source directory, keeping it hidden until fully written."""
    Path(source_dir).mkdir(exist_ok=True)
    temp_path = Path(source_dir, f"_{uuid.uuid4().hex}.parquet")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def _cast_to_utc(table):
    fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return _cast_to_utc(df.toArrow()).to_pylist()


def collect_values(df, *columns):
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def read_table_rows(data_dir, table_name):
    """Read a table from ``data_dir`` as dictionaries, without using Spark."""
    return _cast_to_utc(pq.read_table(table_path(data_dir, table_name))).to_pylist()


def group_rows(rows, key):
    """Group rows into a dictionary of lists keyed by ``key(row)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def truncate_to_hour(time):
    return time and time.replace(minute=0, second=0, microsecond=0)


def get_physical_plan(df, mode="formatted"):
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return _cast_to_utc(connection.sql(statement).to_arrow_table())


def _sort_key(values):
    floats_last = sorted(values, key=lambda value: isinstance(value, float))
    return [
        (
            ("", 0)
            if value is None
            else (
                type(value).__name__,
                round(value, 6) if isinstance(value, float) else value,
            )
        )
        for value in floats_last
    ] + [value is None for value in values]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries hold the same rows, in any order and within floating-point tolerance."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key([row[name] for name in columns]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, statement)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())
