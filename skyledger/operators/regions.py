"""Pairwise correlation of temperature time series between cities in the same region.

A self-join on region and hour would shuffle one row per city pair and hour, and a large region
would end up in one task. Instead, each city's series is split into chunks of several weeks, and a region's
cities are hash-partitioned into tiles. For each pair of tiles, a task accumulates the pairwise moments chunk
by chunk using matrix products. Task memory is independent of both region size and history length.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators.scaling.components import connected_components
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scatter import MIN_VARIANCE
from skyledger.operators.series import hourly_means
from skyledger.workspace import materialize

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CITIES_PER_TILE = 256
MIN_SHARED_HOURS = 24

_PAIRS_SCHEMA = "region string, city_a string, city_b string, shared_hours long, correlation double, mean_abs_difference double"
_COMPONENTS_SCHEMA = "city string, leader string, links long"
_SUBSTITUTES_SCHEMA = "city string, region string, stand_in string, shared_hours long, correlation double, mean_difference double"

# A variance below this fraction of the mean square is floating-point error on a constant series.
_FLOAT_TOLERANCE = 1e-14
_HOURS_PER_CHUNK = 1024

# Correlations that are equal to this many decimal places rank as ties.
_RANKING_DECIMALS = 9


def regional_cities(cities: DataFrame) -> DataFrame:
    """Return ``city`` and ``region`` for the cities with a non-null region."""
    return cities.where(F.col("region").isNotNull()).select("city", "region")


def city_pair_correlation(
    raw: DataFrame,
    cities: DataFrame,
    min_hours: int = MIN_SHARED_HOURS,
    cities_per_tile: int = CITIES_PER_TILE,
) -> DataFrame:
    """Compute the temperature correlation of each same-region city pair with at least ``min_hours`` shared hours.

    The output is quadratic in region size; ``weather_zones`` summarizes it as one row per city.
    """

    def drop_mean_difference(pairs: pd.DataFrame) -> pd.DataFrame:
        return pairs.drop(columns="mean_difference")

    return _map_tile_pairs(
        raw,
        cities,
        min_hours,
        cities_per_tile,
        drop_mean_difference,
        _PAIRS_SCHEMA,
        with_distance=True,
    )


def city_stand_ins(
    raw: DataFrame,
    cities: DataFrame,
    count: int = 3,
    min_hours: int = MIN_SHARED_HOURS,
    cities_per_tile: int = CITIES_PER_TILE,
) -> DataFrame:
    """Return each city's ``count`` most correlated cities in its region, breaking ties by ascending name.

    ``mean_difference`` is the city's mean temperature minus its substitute's. Every pair is compared, but each
    task emits only its top matches per city, so the output is linear rather than quadratic in the number of cities.
    """

    def select_top_matches(pairs: pd.DataFrame) -> pd.DataFrame:
        forward = pairs.dropna(subset="correlation").rename(
            columns={"city_a": "city", "city_b": "stand_in"}
        )
        backward = forward.rename(columns={"city": "stand_in", "stand_in": "city"})
        candidates = pd.concat(
            [
                forward,
                backward.assign(mean_difference=0.0 - backward["mean_difference"]),
            ]
        )
        ranked = candidates.assign(
            place=-candidates["correlation"].round(_RANKING_DECIMALS)
        ).sort_values(["place", "stand_in"])
        return ranked.groupby("city").head(count).drop(columns="place")

    rank_window = Window.partitionBy("city").orderBy(
        F.round("correlation", _RANKING_DECIMALS).desc(), "stand_in"
    )
    return (
        _map_tile_pairs(
            raw,
            cities,
            min_hours,
            cities_per_tile,
            select_top_matches,
            _SUBSTITUTES_SCHEMA,
        )
        .withColumn("stand_in_rank", F.row_number().over(rank_window))
        .where(F.col("stand_in_rank") <= count)
        .select(
            "city",
            "region",
            "stand_in_rank",
            "stand_in",
            "shared_hours",
            "correlation",
            "mean_difference",
        )
    )


def weather_zones(
    raw: DataFrame,
    cities: DataFrame,
    min_correlation: float = 0.9,
    min_hours: int = MIN_SHARED_HOURS,
    cities_per_tile: int = CITIES_PER_TILE,
) -> DataFrame:
    """Group cities into zones: connected components of the pairs with correlation of at least ``min_correlation``.

    A zone is named after the city that sorts first, and an isolated city forms its own zone. Edges between
    cities are never shuffled: each task emits only a city's degree and its local component.
    """

    def find_local_components(pairs: pd.DataFrame) -> pd.DataFrame:
        return _find_city_components(pairs[pairs["correlation"] >= min_correlation])

    local_components = materialize(
        _map_tile_pairs(
            raw,
            cities,
            min_hours,
            cities_per_tile,
            find_local_components,
            _COMPONENTS_SCHEMA,
        )
    )
    members = materialize(
        local_components.groupBy("city").agg(
            F.min("leader").alias("node"), F.sum("links").alias("links")
        )
    )
    # A city assigned to different local components in different tasks connects those components.
    edges = (
        local_components.join(members, "city")
        .select(F.col("leader").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    city_components = join_lookup(
        members, connected_components(materialize(edges)), ["node"], "inner"
    )
    zones = materialize(
        city_components.groupBy("component").agg(
            F.min("city").alias("zone"), F.count("*").alias("zone_size")
        )
    )
    city_zones = join_lookup(city_components, zones, ["component"], "inner")
    return cities.join(city_zones, "city", "left").select(
        "city",
        F.coalesce("zone", "city").alias("zone"),
        F.coalesce("zone_size", F.lit(1)).alias("zone_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def _map_tile_pairs(
    raw: DataFrame,
    cities: DataFrame,
    min_hours: int,
    cities_per_tile: int,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    with_distance: bool = False,
) -> DataFrame:
    """Apply ``transform`` to the city pairs within each tile and between each pair of tiles in a region.

    Only city pairs with at least ``min_hours`` shared hours are included.
    """
    city_regions = regional_cities(cities)
    tile_counts = city_regions.groupBy("region").agg(
        F.ceil(F.count("*") / cities_per_tile).alias("tiles")
    )
    city_tile_counts = join_lookup(
        city_regions, tile_counts.where(F.col("tiles") > 1), ["region"]
    ).fillna({"tiles": 1})
    hour = epoch_hour(F.col("hour"))
    point = F.struct(hour.alias("hours"), F.col("avg_temp").alias("means"))
    chunks = hourly_means(raw).groupBy(
        "city", F.floor(hour / _HOURS_PER_CHUNK).alias("piece")
    )

    def process_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (region, low, high), tile_pair_rows in groupby(
            rows, attrgetter("region", "low", "high")
        ):
            moments = _PairMoments(low, high, with_distance)
            for _, chunk_rows in groupby(tile_pair_rows, attrgetter("piece")):
                moments.add(list(chunk_rows))
            if len(pairs := moments.pairs(min_hours)):
                yield transform(pairs.assign(region=region))

    return (
        chunks.agg(F.collect_list(point).alias("curve"))
        .join(city_tile_counts, "city")
        .withColumn("tile", F.pmod(F.xxhash64("city"), "tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .select(
            "region",
            "low",
            "high",
            "piece",
            "tile",
            "city",
            "curve.hours",
            "curve.means",
        )
        .repartition("region", "low", "high")
        .sortWithinPartitions("region", "low", "high", "piece", "city")
        .mapInPandas(process_partition, schema)
    )


class _PairMoments:
    """Running pairwise sums over shared hours, with a row per low-tile city and a column per high-tile city."""

    def __init__(self, low: int, high: int, with_distance: bool):
        self.tiles = (low, high)
        self.with_distance = with_distance
        # Centre each city on its first chunk to keep the squares small and avoid catastrophic cancellation.
        self.centres = defaultdict(dict)
        self.sums = np.zeros((7, 0, 0))

    def add(self, chunk: list) -> None:
        """Update the running sums with the cities' series for one time chunk."""
        for series in chunk:
            self.centres[series.tile].setdefault(series.city, np.median(series.means))
        hours = np.unique(np.concatenate([series.hours for series in chunk]))
        (left, x, x_mask), (right, y, y_mask) = (
            self._matrices(tile, chunk, hours) for tile in self.tiles
        )
        new_sums = np.zeros((7, len(left), len(right)))
        new_sums[:6] = [
            a @ b.T
            for a, b in (
                (x_mask, y_mask),
                (x, y_mask),
                (x_mask, y),
                (x**2, y_mask),
                (x_mask, y**2),
                (x, y),
            )
        ]
        if self.with_distance:
            for index, means in enumerate(left):
                new_sums[6, index] = np.nansum(np.abs(right - means), axis=1)
        new_sums[:, : self.sums.shape[1], : self.sums.shape[2]] += self.sums
        self.sums = new_sums

    def _matrices(
        self, tile: int, chunk: list, hours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's city-by-hour means (NaN if missing), centred means (0 if missing) and validity mask."""
        city_index = {city: index for index, city in enumerate(self.centres[tile])}
        means = np.full((len(city_index), len(hours)), np.nan)
        for series in chunk:
            if series.tile == tile:
                means[city_index[series.city], np.searchsorted(hours, series.hours)] = (
                    series.means
                )
        centred = means - np.array(list(self.centres[tile].values()))[:, None]
        return means, np.nan_to_num(centred), np.isfinite(means).astype(float)

    def pairs(self, min_hours: int) -> pd.DataFrame:
        """Return statistics for each pair with at least ``min_hours`` shared hours; ``city_a`` sorts first."""
        shared_hours = (
            np.triu(self.sums[0], 1) if self.tiles[0] == self.tiles[1] else self.sums[0]
        )
        pair_indices = np.nonzero(shared_hours >= max(min_hours, 1))
        sides = [
            (self.centres[tile], indices)
            for tile, indices in zip(self.tiles, pair_indices)
        ]
        names = np.array(
            [
                np.array(list(city_centres), object)[indices]
                for city_centres, indices in sides
            ]
        )
        centres = np.array(
            [
                np.array(list(city_centres.values()))[indices]
                for city_centres, indices in sides
            ]
        )
        means, mean_squares, (mean_product, mean_abs_diff) = np.split(
            self.sums[1:, *pair_indices] / shared_hours[pair_indices], 3
        )
        variances = mean_squares - means**2
        stddevs = np.sqrt(
            np.where(
                variances >= np.maximum(MIN_VARIANCE, _FLOAT_TOLERANCE * mean_squares),
                variances,
                np.nan,
            )
        )
        stats = {
            "shared_hours": shared_hours[pair_indices].astype(int),
            "correlation": (
                (mean_product - means.prod(axis=0)) / stddevs.prod(axis=0)
            ).clip(-1, 1),
            "mean_difference": np.where(names[0] < names[1], 1, -1)
            * np.subtract(*(centres + means)),
            **({"mean_abs_difference": mean_abs_diff} if self.with_distance else {}),
        }
        return pd.DataFrame(
            dict(zip(("city_a", "city_b"), np.sort(names, axis=0))) | stats
        )


def _find_city_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Return each city in ``edges`` with its degree (``links``) and its component's minimum name (``leader``)."""
    names, endpoints = np.unique(
        np.concatenate([edges["city_a"], edges["city_b"]]), return_inverse=True
    )
    labels = np.arange(len(names))
    neighbours = np.roll(endpoints, len(edges))
    while (labels[endpoints] != labels[neighbours]).any():
        np.minimum.at(labels, endpoints, labels[neighbours])
    return pd.DataFrame(
        {
            "city": names,
            "leader": names[labels],
            "links": np.bincount(endpoints, minlength=len(names)),
        }
    )
