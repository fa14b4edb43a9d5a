"""Weather condition durations and transition probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, add_seconds
from skyledger.operators.scaling.runs import find_runs
from skyledger.operators.series import readings_with_city_and_time
from skyledger.operators.views import city_hour_keys
from skyledger.workspace import materialize


def readings_with_condition(raw: DataFrame) -> DataFrame:
    """Return the rows that have a city, a measurement timestamp and a condition."""
    return readings_with_city_and_time(raw).filter(F.col("weather_main").isNotNull())


def condition_spells(raw: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Find runs of the same condition per city. A run ends on a change or a gap longer than ``max_gap_hours``.

    If the polls of one measurement disagree, the first condition in code point order is used.
    """
    by_measurement = readings_with_condition(raw).groupBy("city", "api_timestamp")
    conditions = by_measurement.agg(F.min("weather_main").alias("weather_main"))
    spells = find_runs(
        conditions,
        ["city"],
        "api_timestamp",
        "weather_main",
        max_gap_seconds=max_gap_hours * HOUR,
    )
    return spells.select(
        "city",
        F.col("api_timestamp").alias("started_at"),
        "ended_at",
        "weather_main",
        F.col("length").alias("measurements"),
        F.col("next_value").alias("next_main"),
    )


def _count_hourly_transitions(raw: DataFrame) -> DataFrame:
    """Count hour-to-hour condition transitions per city; ``to_main`` is null where the next hour is missing.

    Each hour uses its most frequent condition, with ties broken by ascending sort order.
    """
    city_window = Window.partitionBy("city").orderBy("hour")
    is_adjacent = F.lead("hour").over(city_window) == add_seconds(F.col("hour"), HOUR)
    condition_counts = (
        readings_with_condition(raw).groupBy(*city_hour_keys(), "weather_main").count()
    )
    return (
        condition_counts.groupBy("city", "hour")
        .agg(
            F.min(F.struct(-F.col("count"), "weather_main"))["weather_main"].alias(
                "from_main"
            )
        )
        .withColumn(
            "to_main", F.when(is_adjacent, F.lead("from_main").over(city_window))
        )
        .groupBy("city", "from_main", "to_main")
        .agg(F.count("to_main").alias("transitions"))
        .withColumn(
            "departures",
            F.sum("transitions").over(Window.partitionBy("city", "from_main")),
        )
    )


def condition_transitions(raw: DataFrame) -> DataFrame:
    """Return the count and share of each hour-to-hour condition transition per city."""
    transitions = _count_hourly_transitions(raw).filter(F.col("to_main").isNotNull())
    return transitions.withColumn(
        "share", F.col("transitions") / F.col("departures")
    ).drop("departures")


def forecast_condition_probabilities(raw: DataFrame, hours_ahead: int = 6) -> DataFrame:
    """Compute condition transition probabilities over ``hours_ahead`` hours, using a Markov chain per city.

    A condition with no observed outgoing transitions is an absorbing state. The sparse transition
    matrices of all cities are exponentiated together, by repeated squaring with joins.
    """
    if hours_ahead < 1:
        raise ValueError("hours_ahead must be at least 1")
    transitions = _count_hourly_transitions(raw).filter(
        F.col("to_main").isNotNull() | (F.col("departures") == 0)
    )
    transition_matrix = transitions.select(
        "city",
        "from_main",
        F.coalesce("to_main", "from_main").alias("to_main"),
        F.coalesce(F.try_divide("transitions", "departures"), F.lit(1.0)).alias(
            "probability"
        ),
    )
    return _matrix_power(materialize(transition_matrix), hours_ahead)


def _matrix_power(matrix: DataFrame, exponent: int) -> DataFrame:
    if exponent == 1:
        return matrix
    if exponent % 2:
        return _multiply_matrices(_matrix_power(matrix, exponent - 1), matrix)
    half_power = (
        matrix if exponent == 2 else materialize(_matrix_power(matrix, exponent // 2))
    )
    return _multiply_matrices(half_power, half_power)


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    incoming = left.withColumnsRenamed({"to_main": "via", "probability": "arriving"})
    outgoing = right.withColumnsRenamed({"from_main": "via", "probability": "leaving"})
    paths = incoming.join(outgoing, ["city", "via"]).groupBy(
        "city", "from_main", "to_main"
    )
    return paths.agg(F.sum(F.col("arriving") * F.col("leaving")).alias("probability"))
