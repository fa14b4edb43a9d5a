"""Fixtures for the shared Spark session and the datasets that queries are tested against."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.dataset import TABLE_SCHEMAS
from tests.awkward_feed import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, create_session, write_data_folder


def pytest_addoption(parser):
    parser.addoption(
        "--data-folders",
        default="sf0.01,awkward",
        help="what to check the queries on: folders below TEST_DATA_DIR, or the built 'awkward' and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "folder_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder_name",
            metafunc.config.getoption("--data-folders").split(","),
            scope="module",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        # Hundreds of short, distinct queries gain nothing from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    return create_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    """Parametrize a test over the default session and the session with large-data settings."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset of ties, boundary values and malformed inputs, and return its directory."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def folder_named(awkward_dir, empty_dir):
    """Return a function that resolves a dataset name to a generated directory or one under TEST_DATA_DIR."""
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return lambda name: generated_dirs.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture(scope="module")
def data_dir(folder_named, folder_name):
    """Each folder of ``--data-folders`` in turn."""
    return folder_named(folder_name)
