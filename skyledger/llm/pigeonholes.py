"""Assign fingerprints to tiles of bounded size so that any pair within a given Hamming distance shares a tile.

Fingerprints are split into more bands than the maximum distance. By the pigeonhole principle, near duplicates match
in all but at most that many bands (Manku, Jain and Das Sarma, 2007). Each combination of matching bands defines a
bucket key. This holds however bits are assigned to bands, so an oversized bucket is split again using bands built
from the bits that vary within it.
"""

import math
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bit_planes import BITS
from skyledger.llm.frames import write_and_reload
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize

# Use more bands once random collisions alone would put this many fingerprints in a bucket.
_EXPECTED_BUCKET_ROWS = 2**10
_MAX_TABLES = 256


def assign_comparison_tiles(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned ``tile``, given deduplicated fingerprints.

    A bucket larger than ``tile_rows`` is split repeatedly as long as each split at least halves its candidate pairs.
    Buckets that remain oversized are hash-partitioned into blocks, and each pair of blocks forms a tile of up to
    about ``2 * tile_rows`` rows. Neither step loses a pair within ``max_distance``.
    """
    masks = F.lit(band_masks(fingerprints.count(), max_distance))
    buckets = _split_buckets(
        fingerprints.withColumns({"bucket": F.lit(0), "masks": masks})
    ).drop("parent")
    tiles = []
    while not (
        oversized := materialize(
            buckets.groupBy("bucket").count().filter(F.col("count") > tile_rows)
        )
    ).isEmpty():
        split_plans = _plan_bucket_splits(
            join_lookup(buckets, oversized, ["bucket"], "semi"), max_distance + 1
        )
        planned_buckets = join_lookup(buckets, split_plans, ["bucket"])
        tiles.append(
            _tile_buckets(planned_buckets.filter(F.col("masks").isNull()), tile_rows)
        )
        buckets = write_and_reload(
            _split_buckets(planned_buckets).drop("parent"), "buckets"
        )
    return reduce(
        DataFrame.unionByName, tiles, buckets.withColumnRenamed("bucket", "tile")
    )


def band_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks, as signed longs, such that any pair within ``max_distance`` matches under at least one."""

    def has_enough_bands(num_matching: int) -> bool:
        num_bands = max_distance + num_matching
        num_buckets = 2 ** (BITS * num_matching / num_bands)
        return (
            num_fingerprints <= num_buckets * _EXPECTED_BUCKET_ROWS
            or math.comb(num_bands + 1, max_distance) > _MAX_TABLES
        )

    num_matching = next(filter(has_enough_bands, range(1, BITS)))
    num_bands = max_distance + num_matching
    bands = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint in a ``parent`` bucket to one child ``bucket`` per mask in ``masks``."""
    exploded = members.select(
        "fingerprint", F.col("bucket").alias("parent"), F.explode("masks").alias("mask")
    )
    bucket = F.xxhash64(
        "parent", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select("fingerprint", "parent", bucket.alias("bucket"))


def _plan_bucket_splits(members: DataFrame, num_bands: int) -> DataFrame:
    """Return each bucket's ``size`` and ``masks``; ``masks`` is null unless splitting at least halves the pairs."""
    proposed_masks = materialize(_per_bucket_band_masks(members, num_bands))
    child_sizes = (
        _split_buckets(join_lookup(members, proposed_masks, ["bucket"]))
        .groupBy("parent", "bucket")
        .count()
    )
    pair_counts = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
        F.sum(F.col("count") ** 2).alias("pairs")
    )
    masks = F.when(2 * F.col("pairs") <= F.col("size") ** 2, F.col("masks"))
    return materialize(
        proposed_masks.join(pair_counts, "bucket").select(
            "bucket", "size", masks.alias("masks")
        )
    )


def _per_bucket_band_masks(members: DataFrame, num_bands: int) -> DataFrame:
    """Build each bucket's masks by assigning bits to bands round-robin, most balanced bits first."""

    def score_bit(bit: int) -> Column:
        imbalance = F.abs(
            2 * F.sum(F.bit_get("fingerprint", F.lit(bit))) - F.count("*")
        )
        return F.struct(
            imbalance.alias("lean"),
            F.shiftleft(F.lit(1).cast("long"), bit).alias("bit"),
        )

    def build_mask(band: int) -> Column:
        band_bits = F.filter("bits", lambda _, i: i % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    sorted_bits = F.sort_array(F.array(*map(score_bit, range(BITS))))["bit"]
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), sorted_bits.alias("bits")
    )
    return bucket_stats.select(
        "bucket", "size", F.array(*map(build_mask, range(num_bands))).alias("masks")
    )


def _tile_buckets(members: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks and create one ``tile`` per pair of blocks.

    A bucket with a null ``size`` becomes a single tile.
    """
    num_blocks = F.coalesce(F.ceil(F.col("size") / tile_rows), F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.greatest(num_blocks - 1, F.lit(1))), block
    )
    tile = F.xxhash64("bucket", F.least(block, "other"), F.greatest(block, "other"))
    return members.withColumn("other", F.explode(other_blocks)).select(
        tile.alias("tile"), "fingerprint"
    )
