"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture(scope="session")
def corpus_dir(folder_named):
    return folder_named("sf0.01")


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Fail the test if it uses a Python UDF or the RDD API, which would run Python on the executors."""

    def fail_test(*_args, **_kwargs):
        raise AssertionError("this operator must stay inside the JVM")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_test)
    monkeypatch.setattr(DataFrame, "rdd", property(fail_test))
