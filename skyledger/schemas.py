"""Explicit schemas for the feed's tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A station reading, the observation that a poller publishes, and the row stored in the landing table.
READING_SCHEMA = build_schema(
    city=STRING,
    temperature=DOUBLE,
    humidity=LONG,
    weather_main=STRING,
    weather_description=STRING,
    wind_speed=DOUBLE,
    api_timestamp=TIMESTAMP,
)
OBSERVATION_SCHEMA = build_schema(READING_SCHEMA, ingestion_timestamp=TIMESTAMP)
RAW_WEATHER_SCHEMA = build_schema(OBSERVATION_SCHEMA, processing_timestamp=TIMESTAMP)

PARTITION_OFFSET_SCHEMA = build_schema(topic_partition=LONG, topic_offset=LONG)
TOPIC_MESSAGES_SCHEMA = build_schema(
    PARTITION_OFFSET_SCHEMA, broker_timestamp=TIMESTAMP, value=BinaryType()
)
OFFSET_COMMITS_SCHEMA = build_schema(
    group_id=STRING, topic_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP
)

API_RESPONSES_SCHEMA = build_schema(
    response_id=LONG, city=STRING, status_code=INT, body=STRING, fetched_at=TIMESTAMP
)
LANDED_RESPONSES_SCHEMA = build_schema(API_RESPONSES_SCHEMA, torn_line=STRING)
EXPORT_LINES_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line=STRING)
CITIES_SCHEMA = build_schema(
    city=STRING, country_code=STRING, region=STRING, time_zone=STRING
)

RAW_WEATHER_WITH_OFFSETS_SCHEMA = build_schema(
    PARTITION_OFFSET_SCHEMA, RAW_WEATHER_SCHEMA
)
DEAD_LETTERS_SCHEMA = build_schema(
    PARTITION_OFFSET_SCHEMA, city=STRING, reason=STRING, value=BinaryType()
)
# Partition and offset are not unique across dumps or topics, so a dead letter's key also includes its load.
REJECTION_SCHEMA = build_schema(PARTITION_OFFSET_SCHEMA, rejected_in=STRING)
STORED_DEAD_LETTERS_SCHEMA = build_schema(DEAD_LETTERS_SCHEMA, rejected_in=STRING)
INCOMPLETE_MESSAGES_SCHEMA = build_schema(
    PARTITION_OFFSET_SCHEMA, city=STRING, missing=ArrayType(STRING)
)
LOAD_LEDGER_SCHEMA = build_schema(
    OFFSET_COMMITS_SCHEMA,
    load_id=STRING,
    messages=LONG,
    rows_written=LONG,
    rejected=LONG,
)
FAILED_RESPONSES_SCHEMA = build_schema(
    response_id=LONG, city=STRING, status_code=INT, reason=STRING, message=STRING
)
QUARANTINED_LINES_SCHEMA = build_schema(EXPORT_LINES_SCHEMA, reason=STRING)
