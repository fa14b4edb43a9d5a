"""Strict parsing of JSON objects from a string column, for both batch and streaming queries.

Spark's parser stops after the first value and ignores trailing content, so it would accept two
concatenated messages as one. To detect this, an end marker is inserted as a member before the final
closing brace. The parser reaches that marker only if the input is exactly one object.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.schemas import BOOLEAN, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_WHITE_SPACE = " \t\n\r"
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Randomly generated per process and never persisted, so input data can't spoof the marker.
_END_MARKER = f"e{secrets.token_hex(6)}"


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` with ``schema`` into ``output_col``, which is null unless the input is one complete JSON object.

    Keys are case-sensitive and a duplicate key takes its last value. A field with a mismatched JSON
    type becomes null without affecting the other fields.
    """
    json_text = F.col(input_col)
    parsed = F.col("_parsed")
    # An error means malformed JSON or just a type mismatch. Reparse those few rows with an empty schema to tell which.
    is_well_formed = _parse_with_end_marker(json_text, build_schema()) == F.struct(
        F.lit(True), F.lit(None).cast(STRING)
    )
    is_empty = F.translate(json_text, _WHITE_SPACE, "") == "{}"
    is_object = F.when(parsed["_error"].isNull(), parsed[_END_MARKER]).otherwise(
        is_empty | is_well_formed
    )
    parsed_df = df.withColumn("_parsed", _parse_with_end_marker(json_text, schema))
    return evaluate_once(parsed_df, **{output_col: F.when(is_object, parsed)}).drop(
        "_parsed"
    )


def _parse_with_end_marker(json_text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of the ``schema`` fields, the end marker flag and an ``_error`` that is null on success."""
    trimmed = F.when(json_text.endswith("}"), json_text).otherwise(
        F.rtrim(json_text, F.lit(_WHITE_SPACE))
    )
    # Slicing as binary is a plain copy, whereas slicing a string would count its characters twice.
    unclosed = F.substring(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    ).cast("string")
    marked_json = F.concat(unclosed, F.lit(f',"{_END_MARKER}":true}}'))
    parse_schema = build_schema(schema, **{_END_MARKER: BOOLEAN}, _error=STRING)
    return F.from_json(
        F.when(trimmed.endswith("}"), marked_json), parse_schema, _STRICT_JSON_OPTIONS
    )


def extract_raw_number(json_object: Column, key: str) -> Column:
    """Extract a top-level member of a valid JSON object as a string, preserving numeric literals exactly."""
    quoted = F.regexp_replace(
        json_object, rf'("{key}"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"'
    )
    return F.from_json(quoted, build_schema(**{key: STRING}))[key]


def _prefix_strings(json_text: Column) -> Column:
    """Prefix every JSON string, including keys, with "s" so that "7" and 7 stay distinct when parsed as strings."""
    return F.regexp_replace(json_text, _STRING_LITERAL_PATTERN, '"s$1"')


def first_entry_text(json_object: Column, array_key: str, member: str) -> Column:
    """Return ``member`` of the first object in ``array_key`` if it is a string. A duplicate key takes its last value."""
    entries = F.from_json(
        _prefix_strings(json_object),
        build_schema(**{f"s{array_key}": ArrayType(STRING)}),
    )[f"s{array_key}"]
    value = F.from_json(F.get(entries, 0), build_schema(**{f"s{member}": STRING}))[
        f"s{member}"
    ]
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def json_member_types(json_object: Column) -> Column:
    """Return the ``key_name`` and ``json_type`` of each top-level member of a valid JSON object, in source order."""

    def describe_member(member: Column) -> Column:
        first_char = F.substring(member["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("key_name"),
            json_type.alias("json_type"),
        )

    return F.transform(
        F.map_entries(F.from_json(_prefix_strings(json_object), "map<string,string>")),
        describe_member,
    )
