"""Timestamp arithmetic, parsing and formatting, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000

# The epoch seconds at which the years 1 and 10000 begin.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800

_ISO_LOCAL_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"T(?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
)
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_EXTENDED_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0"
)
_EXPORT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)? UTC\z"


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. ``dt`` must be timezone-aware, or its value would depend on the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt.isoformat()} needs a time zone")
    return F.lit(dt.isoformat()).cast("timestamp")


def floor_time(time: Column, seconds: float) -> Column:
    """Floor ``time`` to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(int(seconds * MICROS_PER_SECOND)))
    )


def hour_bucket(time: Column) -> Column:
    """Truncate ``time`` to the UTC hour, preserving nulls."""
    return floor_time(time, HOUR)


def utc_day(time: Column) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def is_on_utc_day(time: Column, day: date) -> Column:
    """Check whether ``time`` falls on a UTC date, using a range filter to allow predicate pushdown."""
    start = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return (time >= timestamp_literal(start)) & (
        time < timestamp_literal(start + timedelta(days=1))
    )


def epoch_hour(time: Column) -> Column:
    """Return whole hours since the epoch, for window frames measured in clock hours."""
    return F.floor(F.unix_seconds(time) / HOUR)


def utc_hour_of_day(time: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(time), F.lit(24)).cast("int")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add a whole number of elapsed seconds to ``time``."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds with microsecond precision; negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _to_utc_ntz(time: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(time) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def is_valid_timezone(tz: Column) -> Column:
    """Check whether Spark recognizes ``tz`` as a time zone."""
    return F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), tz).isNotNull()


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null for zero (meaning unset) and for years outside 1 to 9999."""
    is_valid = (
        (seconds != 0) & (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND)
    )
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + F.rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("long")
    return F.when(is_valid, F.timestamp_micros(micros))


def format_iso(time: Column) -> Column:
    """The wire form of a timestamp, such as ``2025-10-21T14:05:00.250000+00:00``."""
    datetime_text = _to_utc_ntz(floor_time(time, 1)).cast("string")
    fraction = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND)).cast("string")
    return F.concat(
        F.replace(datetime_text, F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(fraction, 6, "0"),
        F.lit("+00:00"),
    )


def time_zone(name: str) -> str:
    """Validate and return an IANA time zone name. An unchecked typo would reject every timestamp without an offset."""
    try:
        return ZoneInfo(name).key
    except ZoneInfoNotFoundError as error:
        raise ValueError(f"{name!r} is not a known time zone") from error


def parse_iso(text: Column, naive_tz: str = "UTC") -> Column:
    """Parse an ISO-8601 date-time into a timestamp, returning null for any other input.

    The date must be a calendar date, with or without separators. Minutes, seconds, fractional seconds (after a
    point or comma) and the offset are optional. Values without an offset are interpreted in ``naive_tz``: an
    ambiguous time resolves to the earlier instant, and a nonexistent one shifts forward by the DST gap.
    """
    is_naive = text.rlike(rf"{_ISO_LOCAL_PATTERN}\z")
    has_offset = text.rlike(rf"{_ISO_LOCAL_PATTERN}{_ISO_OFFSET_PATTERN}\z")
    tz_suffix = F.when(has_offset, "").when(is_naive, f" {time_zone(naive_tz)}")
    # Spark only parses the full extended format. Normalize the rare other forms, zero-filling omitted fields.
    normalized = F.regexp_replace(
        F.regexp_replace(text, _ISO_LOCAL_PATTERN, _ISO_EXTENDED_REPLACEMENT),
        ":(?=[:.])",
        ":00",
    )
    extended_iso = F.when(text.rlike(r"\A.{10}T..:..:..(?!,)"), text).otherwise(
        normalized
    )
    return F.concat(extended_iso, tz_suffix).try_cast("timestamp")


def parse_export_time(text: Column) -> Column:
    """Parse a CSV export timestamp such as ``2025-10-20 16:05:00.250000 UTC``, returning null for any other format."""
    return F.when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), text).try_cast("timestamp")
