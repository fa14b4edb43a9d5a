"""Clean raw landing table rows: city names, timestamps, units and out-of-range values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.meteorology import (
    null_if_out_of_range,
    normalize_to_celsius,
    is_in_valid_range,
)
from skyledger.functions.times import DAY, seconds_between
from skyledger.operators.cleaning import repair_clock_shift
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.summaries import MAX_CLOCK_LEAD_SECONDS
from skyledger.schemas import RAW_WEATHER_SCHEMA
from skyledger.workspace import materialize

# A longer delay between measurement and processing indicates a clock that was never set.
MAX_DELAY_SECONDS = 365 * DAY


def resolve_city_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each raw city name with its ``readings`` count, canonical ``listed_city`` and ``match`` type.

    The match is 'exact' if the name is in ``cities``, and 'variant' if it matches exactly one listed name
    ignoring case, surrounding spaces and Unicode normalization form. Matching is accent-sensitive. Names
    with several matches are 'ambiguous', those with none are 'unlisted', and both get a null ``listed_city``.
    """
    join_key = F.collate(F.trim("city"), "UNICODE_CI").alias("loosely")
    city_lookup = cities.groupBy(join_key).agg(
        F.count("*").alias("candidates"), F.min("city").alias("candidate")
    )
    is_listed = F.col("is_listed")
    match_count = F.col("candidates")
    match_type = (
        F.when(is_listed, "exact")
        .when(match_count == 1, "variant")
        .when(match_count > 1, "ambiguous")
    )
    return (
        raw.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("readings"))
        .join(cities.select("city", F.lit(True).alias("is_listed")), "city", "left")
        .select("*", join_key)
        .join(city_lookup, "loosely", "left")
        .select(
            "city",
            "readings",
            F.when(is_listed, F.col("city"))
            .when(match_count == 1, F.col("candidate"))
            .alias("listed_city"),
            match_type.otherwise("unlisted").alias("match"),
        )
    )


def repair_readings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every row of ``raw`` with known errors corrected, a ``repaired`` flag and an ``unusable`` reason.

    Replaces variant city names with the listed name, converts local times to UTC and kelvin to Celsius,
    and nulls out-of-range humidity and wind speed. ``unusable`` is null for a valid row, and otherwise
    'no_city', 'no_time', 'broken_clock' or 'impossible_temperature'.
    """
    variants = (
        resolve_city_names(raw, cities)
        .filter(F.col("match") == "variant")
        .select("city", "listed_city")
    )
    fixes = {
        "city": F.coalesce("listed_city", "city"),
        "temperature": normalize_to_celsius(F.col("temperature")),
        "humidity": null_if_out_of_range("humidity"),
        "wind_speed": null_if_out_of_range("wind_speed"),
    }
    is_repaired = F.greatest(
        F.col("shift_hours") != 0,
        *(~fix.eqNullSafe(F.col(name)) for name, fix in fixes.items())
    )
    delay_seconds = seconds_between(
        F.col("api_timestamp"), F.col("processing_timestamp")
    )
    unusable_reason = (
        F.when(F.col("city").isNull() | (F.trim("city") == ""), "no_city")
        .when(F.col("api_timestamp").isNull(), "no_time")
        .when(
            ~delay_seconds.between(-MAX_CLOCK_LEAD_SECONDS, MAX_DELAY_SECONDS),
            "broken_clock",
        )
        .when(~is_in_valid_range("temperature"), "impossible_temperature")
    )
    return (
        join_lookup(repair_clock_shift(raw), materialize(variants), ["city"])
        .withColumns({**fixes, "repaired": is_repaired})
        .select(
            *RAW_WEATHER_SCHEMA.names, "repaired", unusable_reason.alias("unusable")
        )
    )
