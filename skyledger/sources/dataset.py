"""Read the feed's six tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.scaling.partitioning import spread

TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "raw_weather": schemas.RAW_WEATHER_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "cities": schemas.CITIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, partitioned so that parsing or serialization uses every core even for one small file."""
    return spread(read_table(spark, data_dir, name))
