"""Parse and validate the lines of a legacy CSV export.

Spark's CSV parser accepts unescaped quotes and can't distinguish ``""`` from an empty field, so
lines are split with a strict regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import parse_export_time
from skyledger.functions.values import parse_integer, parse_number
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.schemas import (
    DOUBLE,
    LONG,
    QUARANTINED_LINES_SCHEMA,
    RAW_WEATHER_SCHEMA,
    STRING,
    TIMESTAMP,
)

GOOD = "good"
SKIPPED = "skipped"

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_PARSERS = {
    STRING: lambda text: text,
    DOUBLE: parse_number,
    LONG: parse_integer,
    TIMESTAMP: parse_export_time,
}


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add the nine typed columns and a ``verdict`` to every line, and set ``line`` to null for valid ones.

    The verdict is 'good', 'skipped' for headers and blank lines, or an error code: 'bad_quoting',
    'wrong_field_count', 'missing_temperature' or 'type_error'.
    """
    line, fields = F.col("line"), F.col("fields")
    split_df = evaluate_once(
        lines_df,
        fields=F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
        ),
    )
    unquoted_cols = [
        _unquote(F.get(fields, index)).alias(name)
        for index, name in enumerate(RAW_WEATHER_SCHEMA.names)
    ]
    raw_fields = {name: F.col("written")[name] for name in RAW_WEATHER_SCHEMA.names}
    typed_df = evaluate_once(
        evaluate_once(split_df, written=F.struct(*unquoted_cols)),
        **{
            field.name: _PARSERS[field.dataType](raw_fields[field.name])
            for field in RAW_WEATHER_SCHEMA
        },
    )
    verdict = (
        F.when(line == "", SKIPPED)
        .when(F.concat_ws(",", fields) != line, "bad_quoting")
        .when(F.size(fields) != len(raw_fields), "wrong_field_count")
        .when(F.array(*raw_fields.values()) == F.lit(RAW_WEATHER_SCHEMA.names), SKIPPED)
        .when(raw_fields["temperature"].isNull(), "missing_temperature")
        .when(
            F.greatest(
                *(
                    text.isNotNull() & F.col(name).isNull()
                    for name, text in raw_fields.items()
                )
            ),
            "type_error",
        )
        .otherwise(GOOD)
    )
    validated_df = typed_df.withColumn("verdict", verdict).drop("fields", "written")
    return validated_df.withColumn("line", F.when(F.col("verdict") != GOOD, line))


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_export_lines``, with their source file and line number."""
    return parsed_df.filter(F.col("verdict") == GOOD).select(
        "file_name", "line_no", *RAW_WEATHER_SCHEMA.names
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text and rejection reason."""
    malformed_df = parsed_df.filter(~F.col("verdict").isin(GOOD, SKIPPED))
    return malformed_df.withColumnRenamed("verdict", "reason").select(
        *QUARANTINED_LINES_SCHEMA.names
    )


def export_file_audit(parsed_df: DataFrame) -> DataFrame:
    """Return line counts by outcome and the processing time range per file. ``ends_damaged`` flags likely truncation."""
    verdict = F.col("verdict")
    is_malformed = ~verdict.isin(GOOD, SKIPPED)
    processed_at = F.when(verdict == GOOD, F.col("processing_timestamp"))
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(verdict == GOOD).alias("good"),
        F.count_if(verdict == SKIPPED).alias("skipped"),
        F.count_if(is_malformed).alias("damaged"),
        F.min(processed_at).alias("first_processed"),
        F.max(processed_at).alias("last_processed"),
        F.max_by(is_malformed, "line_no").alias("ends_damaged"),
    )
