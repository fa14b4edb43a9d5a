"""Detect sensor faults with a per-station anomaly score.

Weather affects a whole region while a fault affects one station, so the region's hourly deviation
is first subtracted from every reading. Each station's residuals are then summarised with robust
statistics: medians, interquartile ranges and correlations of clipped z-scores. A reading's score
is its Mahalanobis distance from that distribution, which is high both for extreme values and for
unusual combinations of normal values.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.meteorology import null_if_out_of_range, is_in_valid_range
from skyledger.functions.times import hour_bucket
from skyledger.functions.values import clamp
from skyledger.operators.regions import regional_cities
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.series import readings_with_city_and_time
from skyledger.workspace import materialize

# Lower bound on each sensor's scale estimate.
_MIN_SCALE = {"temperature": 1.0, "humidity": 5.0, "wind_speed": 1.5}

SENSORS = tuple(_MIN_SCALE)
_SENSOR_PAIRS = {
    f"{first}_with_{second}": (first, second)
    for first, second in combinations(SENSORS, 2)
}

_IQR_PER_SIGMA = 1.349
# Correlations are estimated from z-scores clipped to this limit, then shrunk to keep the matrix invertible.
_TRAINING_Z_LIMIT = 3.0
_SHRINKAGE = 0.95
_MAX_Z_SCORE = 1e6


def _shrunk_median(sensor: str) -> Column:
    """Return a median aggregate, shrunk towards zero for small groups where one faulty station could dominate."""
    peer_count = F.count(sensor) - 1
    return F.percentile_approx(sensor, 0.5) * peer_count**2 / (peer_count**2 + 1)


def regional_residuals(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return distinct readings with their ``region`` and sensor residuals (value minus hourly regional deviation)."""
    deduped = (
        readings_with_city_and_time(raw)
        .groupBy("city", "api_timestamp", *SENSORS)
        .agg(F.count("*").alias("polls"))
    )
    with_hour = deduped.withColumn("hour", hour_bucket(F.col("api_timestamp")))
    readings = materialize(join_lookup(with_hour, regional_cities(cities), ["city"]))
    regional_deviations = (
        readings.dropna(subset="region")
        .groupBy("region", "city", "hour")
        .agg(*(F.avg(null_if_out_of_range(sensor)).alias(sensor) for sensor in SENSORS))
        .withColumns(
            {
                sensor: F.col(sensor)
                - F.median(sensor).over(Window.partitionBy("city"))
                for sensor in SENSORS
            }
        )
        .groupBy("region", "hour")
        .agg(*(_shrunk_median(sensor).alias(f"{sensor}_swing") for sensor in SENSORS))
    )
    residuals = [
        (F.col(sensor) - F.zeroifnull(f"{sensor}_swing")).alias(f"{sensor}_residual")
        for sensor in SENSORS
    ]
    joined = join_lookup(readings, materialize(regional_deviations), ["region", "hour"])
    return joined.select(
        "city", "region", "api_timestamp", *SENSORS, "polls", *residuals
    )


def _z(sensor: str) -> Column:
    z_score = (F.col(f"{sensor}_residual") - F.col(f"{sensor}_centre")) / F.col(
        f"{sensor}_spread"
    )
    return clamp(z_score, -_MAX_Z_SCORE, _MAX_Z_SCORE)


def train(residuals: DataFrame, folder: str) -> None:
    """Estimate each station's medians, scales and correlations from ``regional_residuals``, and save them."""
    agg_exprs = []
    for sensor in SENSORS:
        quartiles = F.percentile_approx(
            F.when(is_in_valid_range(sensor), F.col(f"{sensor}_residual")),
            [0.25, 0.5, 0.75],
        )
        scale = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, F.lit(_MIN_SCALE[sensor])
        )
        agg_exprs += [
            quartiles[1].alias(f"{sensor}_centre"),
            scale.alias(f"{sensor}_spread"),
        ]
    station_stats = materialize(residuals.groupBy("city").agg(*agg_exprs))

    def correlation(first: str, second: str) -> Column:
        a, b = (
            clamp(_z(sensor), -_TRAINING_Z_LIMIT, _TRAINING_Z_LIMIT)
            for sensor in (first, second)
        )
        return F.zeroifnull(
            _SHRINKAGE * F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b)))
        )

    by_station = join_lookup(residuals, station_stats, ["city"], "inner").groupBy(
        *station_stats.columns
    )
    by_station.agg(
        *(correlation(*pair).alias(name) for name, pair in _SENSOR_PAIRS.items())
    ).write.parquet(f"{folder}/stations")


def predict(residuals: DataFrame, folder: str, threshold: float = 6.0) -> DataFrame:
    """Score the output of ``regional_residuals`` against the saved station statistics.

    Adds each sensor's z-score, the joint ``fault_score``, the most anomalous sensor as ``suspect``, and
    ``likely_fault``, which is true if the score exceeds ``threshold`` or a value is out of range. Sensors
    with a missing value or no training statistics are excluded from the distance.
    """
    station_stats = residuals.sparkSession.read.parquet(f"{folder}/stations")
    z_columns = {sensor: f"{sensor}_z" for sensor in SENSORS}
    x, y, z = map(F.zeroifnull, z_columns.values())
    xy, xz, yz = (
        F.when(
            F.isnotnull(z_columns[first]) & F.isnotnull(z_columns[second]), F.col(name)
        ).otherwise(0.0)
        for name, (first, second) in _SENSOR_PAIRS.items()
    )
    # Quadratic form of the inverse correlation matrix, expanded using cofactors.
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    determinant = 1 - xy * xy - xz * xz - yz * yz + 2 * xy * xz * yz
    worst_sensor = F.greatest(
        *(
            F.struct(
                (~is_in_valid_range(sensor)).eqNullSafe(True).alias("impossible"),
                F.abs(name).alias("deviation"),
                F.lit(sensor).alias("sensor"),
            )
            for sensor, name in z_columns.items()
        )
    )
    return (
        join_lookup(residuals, station_stats, ["city"])
        .withColumns({name: _z(sensor) for sensor, name in z_columns.items()})
        .withColumns(
            {
                "fault_score": F.sqrt((squared_terms + 2 * cross_terms) / determinant),
                "worst": worst_sensor,
            }
        )
        .select(
            "city",
            "region",
            "api_timestamp",
            *SENSORS,
            "polls",
            *z_columns.values(),
            "fault_score",
            F.col("worst.sensor").alias("suspect"),
            ((F.col("fault_score") > threshold) | F.col("worst.impossible")).alias(
                "likely_fault"
            ),
        )
    )


def score_sensor_faults(
    raw: DataFrame, cities: DataFrame, folder: str, threshold: float = 6.0
) -> DataFrame:
    """Train on ``raw`` and score its distinct readings. Rows without a city or timestamp are dropped."""
    residuals = regional_residuals(raw, cities)
    train(residuals, folder)
    return predict(residuals, folder, threshold)
