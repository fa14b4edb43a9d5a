"""Value extraction and type conversion. Invalid input yields null and never fails a job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain Spark cast would also accept padding, hexadecimal and type suffixes such as "5d".
_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``number`` to ``[min_value, max_value]``, preserving nulls."""
    return F.when(
        number.isNotNull(),
        F.least(F.greatest(number, F.lit(min_value)), F.lit(max_value)),
    )


def parse_number(text: Column) -> Column:
    """Parse a string in decimal notation as a finite double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Exactly integral values such as ``61.0`` and ``1e2`` are accepted; ``61.5`` is not."""
    digits = F.regexp_replace(text, r"[eE].*|\D", "")
    trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1)) - trailing_zeros
    exponent = F.zeroifnull(F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"))
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(trailing_zeros == F.length(digits), 0)
        .when(
            (scale <= exponent) & (exponent < 2**30),
            text.try_cast("decimal(19,0)").try_cast("long"),
        )
    )


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def with_default(text: Column, default: str) -> Column:
    """Replace a missing or null string with ``default``."""
    return F.coalesce(text, F.lit(default))


def nested_field(parent: Column, name: str) -> Column:
    """Return a nested field, or null if the field or its parent is absent."""
    return parent.getField(name)


def first_condition(conditions: Column) -> Column:
    """Return the first element of a variant array, or null if the value is missing, empty or not an array."""
    return F.try_variant_get(conditions, "$[0]", "variant")


def text_field(parent: Column, name: str) -> Column:
    """Return a variant object's field if it is a JSON string, otherwise null."""
    value = F.try_variant_get(parent, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
