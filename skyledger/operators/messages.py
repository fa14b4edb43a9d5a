"""Serialize, deserialize and validate observations in the JSON wire format.

Every step is a projection or a filter, so the same code runs in batch and streaming queries without
a shuffle. Call ``decode_messages`` first; the downstream steps operate on its output.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_iso, parse_iso
from skyledger.functions.values import (
    INTEGER_PATTERN,
    parse_integer,
    parse_number,
    try_decode_utf8,
    with_default,
)
from skyledger.operators.json_objects import extract_raw_number, with_json_object
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.schemas import (
    DEAD_LETTERS_SCHEMA,
    DOUBLE,
    INCOMPLETE_MESSAGES_SCHEMA,
    OBSERVATION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)

MALFORMED_JSON = "malformed_json"
MISSING_TEMPERATURE = "missing_temperature"
TYPE_ERROR = "type_error"
REJECT_REASONS = (MALFORMED_JSON, MISSING_TEMPERATURE, TYPE_ERROR)

# Placeholder for dead-letter records that have no city.
UNKNOWN_CITY = "UNKNOWN"

# Read fields as strings first, because a typed read can't distinguish a numeric string like "7.5" from "warm".
_RAW_FIELDS_SCHEMA = build_schema(**dict.fromkeys(OBSERVATION_SCHEMA.names, STRING))


def add_missing_columns(observations_df: DataFrame) -> DataFrame:
    """Add a typed null column for each ``OBSERVATION_SCHEMA`` field missing from the input."""
    missing_fields = [
        field
        for field in OBSERVATION_SCHEMA
        if field.name not in observations_df.columns
    ]
    return observations_df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        )
    )


def encode_messages(observations_df: DataFrame) -> DataFrame:
    """Serialize each observation to a message ``value``: a UTF-8 JSON object with all eight keys, including nulls."""
    payload_cols = [
        (
            format_iso(F.col(field.name)).alias(field.name)
            if field.dataType == TIMESTAMP
            else F.col(field.name)
        )
        for field in OBSERVATION_SCHEMA
    ]
    json_text = F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
    return add_missing_columns(observations_df).select(
        json_text.cast("binary").alias("value")
    )


def decode_messages(messages_df: DataFrame, naive_tz: str = "UTC") -> DataFrame:
    """Decode and validate each message's ``value`` without dropping any rows.

    Adds ``raw_text``, ``is_object``, ``key_names``, the ``written`` struct of raw field strings,
    the columns from ``enforce_types``, ``missing`` (keys absent from a record that has a temperature)
    and ``reason`` (the rejection reason, or null if accepted). Timestamps without an offset are
    interpreted in ``naive_tz``.
    """
    text_df = messages_df.withColumn("raw_text", try_decode_utf8(F.col("value")))
    typed_df = enforce_types(
        with_json_object(text_df, "raw_text", _RAW_FIELDS_SCHEMA, "written"), naive_tz
    )
    is_object = F.col("written").isNotNull()
    has_temperature = F.col("written.temperature").isNotNull()
    reason = (
        F.when(~is_object, MALFORMED_JSON)
        .when(~has_temperature, MISSING_TEMPERATURE)
        .when(F.size("failed_fields") > 0, TYPE_ERROR)
    )
    key_names = F.when(is_object, F.json_object_keys("raw_text"))
    # Listing the keys parses the JSON a second time, so only check records that have a null field.
    has_null = F.greatest(
        *(F.col("written")[name].isNull() for name in OBSERVATION_SCHEMA.names)
    )
    missing_keys = F.when(
        has_temperature & has_null,
        F.array_except(F.lit(OBSERVATION_SCHEMA.names), key_names),
    )
    return typed_df.withColumns(
        {
            "is_object": is_object,
            "key_names": key_names,
            "missing": missing_keys.otherwise(F.array()),
            "reason": reason,
        }
    )


def enforce_types(df: DataFrame, naive_tz: str = "UTC") -> DataFrame:
    """Convert the strings in the ``written`` struct, parsed from ``raw_text``, to the eight typed columns.

    A field that fails conversion becomes null and is listed in ``failed_fields``. Missing and null
    fields don't count as failures, and value ranges are not validated.
    """
    parsers = {DOUBLE: parse_number, TIMESTAMP: lambda text: parse_iso(text, naive_tz)}
    raw_fields = {name: F.col("written")[name] for name in OBSERVATION_SCHEMA.names}
    # The JSON parser reads non-integer literals as doubles, which can round a fractional value to a whole number.
    is_exact = F.coalesce(raw_fields["humidity"].rlike(INTEGER_PATTERN), F.lit(True))
    humidity_text = F.when(is_exact, raw_fields["humidity"]).otherwise(
        extract_raw_number(F.col("raw_text"), "humidity")
    )
    string_cols = {
        field.name: raw_fields[field.name]
        for field in OBSERVATION_SCHEMA
        if field.dataType == STRING
    }
    converted_cols = {
        field.name: parsers[field.dataType](raw_fields[field.name])
        for field in OBSERVATION_SCHEMA
        if field.dataType in parsers
    }
    # Convert in two steps, because a single step would generate a method too large for the JVM to compile.
    partially_typed_df = evaluate_once(df, **string_cols, **converted_cols).withColumn(
        "_humidity", humidity_text
    )
    typed_df = evaluate_once(
        partially_typed_df, humidity=parse_integer(F.col("_humidity"))
    )
    failures = {
        name: text.isNotNull() & F.col(name).isNull()
        for name, text in raw_fields.items()
        if name not in string_cols
    }
    return typed_df.select(
        *df.columns,
        *OBSERVATION_SCHEMA.names,
        _names_where(failures).alias("failed_fields")
    )


def optional_number(key: str) -> Column:
    """Parse an extra top-level ``key`` of a decoded message as a finite number, quoted or not; otherwise return null."""
    return parse_number(F.from_json("raw_text", build_schema(**{key: STRING}))[key])


def require_temperature(decoded_df: DataFrame) -> DataFrame:
    """Filter to JSON objects with a non-null temperature of any type, including zero and negative values."""
    return decoded_df.filter(F.col("written.temperature").isNotNull())


def get_accepted_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages: those with a temperature and no type conversion errors."""
    return decoded_df.filter(F.col("reason").isNull())


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return rejected messages as dead-letter records, with their topic position, city, reason and original bytes."""
    rejected_df = decoded_df.filter(F.col("reason").isNotNull())
    return rejected_df.withColumn(
        "city", with_default(F.col("city"), UNKNOWN_CITY)
    ).select(*DEAD_LETTERS_SCHEMA.names)


def find_incomplete_records(decoded_df: DataFrame) -> DataFrame:
    """Return records that have a temperature but are missing other keys. An explicit null doesn't count as missing."""
    return decoded_df.filter(F.size("missing") > 0).select(
        *INCOMPLETE_MESSAGES_SCHEMA.names
    )


def with_processing_timestamp(
    df: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Set ``processing_timestamp`` to ``timestamp``, defaulting to the start of the query or micro-batch."""
    return df.withColumn(
        "processing_timestamp",
        F.current_timestamp() if timestamp is None else timestamp,
    )


def _names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Uses concat and split because ``filter`` lacks codegen."""
    joined_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.when(joined_names == "", F.array()).otherwise(F.split(joined_names, ","))
