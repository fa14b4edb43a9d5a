"""Exact arithmetic on the decimal representation of readings.

Ranks, categories and rounding are sensitive to the last bit of a mean, which depends on row order in a
floating-point sum. Summing decimals avoids this but costs ten times the CPU. Instead, each reading is split
into integer components that sum exactly in any order: its hundredths and, for the rare higher-precision
reading, two further groups of eight digits. For readings of a million or more, the ten-thousands are summed
separately to preserve the hundredths of smaller readings. Components are stored as doubles, so an extremely
large total loses precision instead of overflowing and failing the job.

Means are exact as long as readings and their total are below 1e16 and have at most 18 decimal places. Anything
beyond either limit is still included, but at double precision.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import DOUBLE, build_schema

_DECIMAL_TYPE = "decimal(34,18)"
_DIGIT_GROUP_BASE = 10**8
_LARGE, _COARSE = 1e6, 10_000
_UNITS = {
    "coarse": _COARSE,
    "hundredths": Decimal("1e-2"),
    "fine": Decimal("1e-10"),
    "finest": Decimal("1e-18"),
}

EXACT_SUM = build_schema(**dict.fromkeys(_UNITS, DOUBLE), dust=DOUBLE)

# Either an ``EXACT_SUM`` struct or a dict of its fields. The dict produces a much smaller query plan.
ExactSum = Column | dict[str, Column]


def round2(number: Column) -> Column:
    """Round to two decimal places using HALF_UP (ties away from zero), so 1.005 becomes 1.01."""
    return F.round(number, 2)


def value_range(max_value: Column, min_value: Column) -> Column:
    """Compute ``max_value - min_value`` exactly, then round to two decimal places."""
    exact_diff = round2(
        max_value.try_cast(_DECIMAL_TYPE) - min_value.try_cast(_DECIMAL_TYPE)
    )
    return F.coalesce(exact_diff.cast("double"), max_value - min_value)


def exact_sum(reading: Column) -> Column:
    """Aggregate readings into an ``EXACT_SUM`` struct for ``mean_from_sum`` and ``decimal_mean_from_sum``."""
    return _as_struct(_sum_components(reading))


def _as_struct(components: dict[str, Column]) -> Column:
    return F.struct(*(components[name].alias(name) for name in EXACT_SUM.names))


def _sum_components(reading: Column) -> dict[str, Column]:
    decimal_value = reading.try_cast(_DECIMAL_TYPE)
    is_large = F.abs(reading) >= _LARGE
    needs_extra_precision = is_large | (F.rint(reading * 100) / 100 != reading)
    remainder = F.when(
        is_large, F.coalesce(decimal_value % _COARSE, F.lit(0))
    ).otherwise(decimal_value)
    hundredths = F.rint(
        F.when(is_large, remainder.cast("double")).otherwise(reading) * 100
    )
    coarse = F.coalesce(
        (decimal_value - remainder).cast("decimal(17,0)") / _COARSE, reading / _COARSE
    )
    digits = (
        (remainder - (hundredths / 100).try_cast(_DECIMAL_TYPE)).try_cast(
            "decimal(18,18)"
        )
        * 10**18
    ).cast("long")
    extra_components = {
        "coarse": F.when(is_large, coarse),
        "fine": F.when(
            needs_extra_precision,
            F.call_function("div", digits, F.lit(_DIGIT_GROUP_BASE)),
        ),
        "finest": F.when(needs_extra_precision, digits % _DIGIT_GROUP_BASE),
        "dust": F.when(needs_extra_precision, reading - decimal_value.cast("double")),
    }
    sums = {
        name: F.coalesce(F.sum(value.cast("double")), F.lit(0.0))
        for name, value in extra_components.items()
    }
    return sums | {"hundredths": F.sum(hundredths)}


def merge_sums(partial_sum: Column) -> Column:
    """Aggregate partial ``exact_sum`` results into a single total."""
    return _as_struct({name: F.sum(partial_sum[name]) for name in EXACT_SUM.names})


def decimal_mean_from_sum(total: ExactSum, count: Column) -> Column:
    """Return the mean to 22 decimal places, or null if there are no readings or the decimal type overflows."""
    coarse, hundredths, fine, finest = (
        (total[name].try_cast("decimal(19,0)") * F.lit(unit)).try_cast(_DECIMAL_TYPE)
        for name, unit in _UNITS.items()
    )
    return F.try_divide(
        (coarse + hundredths + fine + finest).try_cast("decimal(38,22)"), count
    )


def mean_from_sum(total: ExactSum, count: Column) -> Column:
    """Return the double nearest to the exact mean, so that equal means compare equal."""
    has_extra_components = (
        (total["coarse"] != 0) | (total["fine"] != 0) | (total["finest"] != 0)
    )
    mean = F.coalesce(
        F.when(
            has_extra_components, decimal_mean_from_sum(total, count).cast("double")
        ),
        F.try_divide(total["hundredths"], count * 100.0)
        + F.try_divide(total["coarse"], count) * _COARSE,
    )
    return mean + F.try_divide(total["dust"], count)


def exact_mean(column_name: str) -> Column:
    """Aggregate a column's non-null readings into a mean that is independent of row order and partitioning."""
    return mean_from_sum(_sum_components(F.col(column_name)), F.count(column_name))


def snap_to_zero(number: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(number) <= tolerance, 0.0).otherwise(number)
