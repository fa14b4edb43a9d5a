"""Cluster cities into climate types using k-means on their standardised mean temperature, humidity and wind speed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import exact_mean
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize, side_by_side, write_table

FEATURES = ("avg_temp", "avg_humidity", "avg_wind_speed")


def climate_features(raw: DataFrame, min_readings: int = 24) -> DataFrame:
    """Compute ``FEATURES`` for each city with at least ``min_readings`` rows, dropping cities with null features."""
    cities = raw.groupBy("city").agg(
        F.count("*").alias("readings"),
        exact_mean("temperature").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        exact_mean("wind_speed").alias("avg_wind_speed"),
    )
    return cities.filter(F.col("readings") >= min_readings).drop("readings").dropna()


def _with_feature_array(features: DataFrame, folder: str) -> DataFrame:
    scaling = features.sparkSession.read.parquet(f"{folder}/scaling").first()
    scaled_features = [
        (
            (F.col(name) - scaling[name].mean) / scaling[name].spread
            if scaling[name].spread
            else F.lit(0.0)
        )
        for name in FEATURES
    ]
    return features.withColumn("point", F.array(*scaled_features))


def _euclidean_distance(centroid: Column) -> Column:
    return F.sqrt(
        sum(
            (F.col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(FEATURES))
        )
    )


def cluster_cities_by_climate(
    raw: DataFrame, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Return each city's features, ``cluster`` and ``distance`` to the centroid in standardised units."""
    return train(materialize(climate_features(raw)), folder, num_clusters)


def train(
    features: DataFrame, folder: str, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster rows of ``climate_features``, save the scaling statistics and centroids, and return the assignments.

    Keeps the best of ``num_runs`` seeded runs. The features are read several times, so should be materialized.
    """
    scaling_aggs = [
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")).alias(
            name
        )
        for name in FEATURES
    ]
    features.agg(*scaling_aggs).write.parquet(f"{folder}/scaling")
    assigned = _assign_clusters(
        _with_feature_array(features, folder), num_clusters, num_runs
    )
    centroid = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))))
    centroids = write_table(
        assigned.groupBy("cluster").agg(centroid.alias("centre")), f"{folder}/centres"
    )
    with_centroids = join_lookup(assigned, centroids, ["cluster"], "inner")
    return with_centroids.select(
        "city",
        *FEATURES,
        "cluster",
        _euclidean_distance(F.col("centre")).alias("distance"),
    )


def _assign_clusters(points: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        cluster_id = (
            F.array_position(
                F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
            )
            - 1
        )
        return points.withColumn("cluster", cluster_id.cast("int"))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, seed=seed)
        for seed in range(num_runs)
    ]
    models = side_by_side(
        points.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    ).transform(vectors)


def predict(features: DataFrame, folder: str) -> DataFrame:
    """Assign rows of ``climate_features`` to the nearest saved centroid, adding ``cluster`` and ``distance``."""
    centroids = features.sparkSession.read.parquet(f"{folder}/centres").collect()
    candidates = [
        F.struct(
            _euclidean_distance(F.lit(row.centre)).alias("distance"),
            F.lit(row.cluster).alias("cluster"),
        )
        for row in centroids
    ]
    assigned = _with_feature_array(features, folder).withColumn(
        "nearest", F.array_min(F.array(*candidates))
    )
    return assigned.select("city", *FEATURES, "nearest.cluster", "nearest.distance")
