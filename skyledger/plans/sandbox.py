"""Catalog entries and sessions for the built-in queries, isolated from the caller's own."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.landing import create_raw_table
from skyledger.sources.tables import AppendTable
from skyledger.workspace import new_scratch_path


def create_catalog_table(history_df: DataFrame) -> AppendTable:
    """Load ``history_df`` into a ``raw_weather`` landing table in a new database in the shared scratch directory."""
    spark = history_df.sparkSession
    database = f"weather_{uuid.uuid4().hex}"
    database_path = new_scratch_path(spark, "database")
    spark.sql(f"CREATE DATABASE {database} LOCATION :folder", {"folder": database_path})
    table = create_raw_table(
        spark, f"{database}.raw_weather", f"{database_path}/raw_weather"
    )
    table.append(history_df, "history")
    return table


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the catalog and shuffle partition count of ``spark``, but none of its temporary views."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return session
