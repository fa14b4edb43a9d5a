"""Joins on nullable or heavily skewed keys. All of them use null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from skyledger.operators.scaling.key_filter import is_selective, split_by_bloom_filter
from skyledger.operators.scaling.thresholds import max_broadcast_bytes, max_group_rows
from skyledger.workspace import materialize

_ROW_BYTES = 32
_FIELD_BYTES = 8

# Number of hash buckets used to detect skew. This also bounds the row count of the salt table.
_BUCKETS = 2**16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``lookup``.

    The lookup is scanned first to estimate its size, so it should be cached or stored. A small lookup is
    broadcast, so looking up a batch in a large table doesn't shuffle the table.
    """
    keys_df = lookup.select(*keys)
    return join_null_safe(
        df,
        F.broadcast(keys_df) if _is_broadcastable(keys_df) else keys_df.distinct(),
        keys,
        "semi",
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per key.

    The lookup is scanned first to estimate its size, so it should be stored or materialized. A small
    lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, and hot keys are
    salted in proportion to their row counts. Inner and semi joins first prefilter ``df`` with a Bloom
    filter of the lookup's keys, unless there are too many keys for it to be selective.
    """
    return _join_lookup(df, lookup, keys, how, df)


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``join_lookup`` optimized for wide rows with a low match rate.

    If the lookup is large, rows rejected by a Bloom filter skip the shuffle at the cost of a second scan.
    """
    if _is_broadcastable(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, "left")
    if not _can_use_bloom_filter(lookup):
        return _salted_join(df, lookup, keys, "left", df)
    candidates_df, unmatched_df = _split_by_lookup_keys(df, lookup, keys)
    return _salted_join(candidates_df, lookup, keys, "left", candidates_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_lookups(df: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Left-join each lookup on its keys, detecting skew on ``df`` to avoid recomputing earlier joins."""
    joined_df = df
    for lookup, keys in lookups:
        joined_df = _join_lookup(joined_df, lookup, keys, "left", df)
    return joined_df


def _join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_source_df: DataFrame,
) -> DataFrame:
    if _is_broadcastable(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    if how in ("inner", "semi") and _can_use_bloom_filter(lookup):
        df, _ = _split_by_lookup_keys(df, lookup, keys)
        skew_source_df = df
    return _salted_join(df, lookup, keys, how, skew_source_df)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so both sides agree even if their types differ."""
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _can_use_bloom_filter(lookup: DataFrame) -> bool:
    return is_selective(lookup.count(), max_broadcast_bytes(lookup.sparkSession))


def _split_by_lookup_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return split_by_bloom_filter(
        df, lookup, _key_hash(df, keys), max_broadcast_bytes(df.sparkSession)
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_source_df: DataFrame,
) -> DataFrame:
    bucket = F.pmod(_key_hash(df, keys), F.lit(_BUCKETS))
    skewed_buckets = F.broadcast(
        _find_skewed_buckets(skew_source_df.select(bucket.alias("_bucket")))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = side_df.withColumn("_bucket", bucket).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed_df.select(*side_df.columns, salt.alias("_salt"))

    # IDs and timestamps spread the rows within a partition, and the partition ID spreads identical rows from
    # different partitions. Unlike a random salt, both are deterministic across task retries.
    salt_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | TimestampType)
    ]
    salted_df = add_salt(
        df,
        F.pmod(
            F.hash(F.lit(0), *salt_cols).cast("long") + F.spark_partition_id(),
            num_salts,
        ),
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_null_safe(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _find_skewed_buckets(buckets: DataFrame) -> DataFrame:
    """Return the buckets above both twice the mean size and ``max_group_rows``, with their number of ``_salts``."""
    counts_df = materialize(buckets.groupBy("_bucket").count())
    skew_threshold = counts_df.agg(2 * F.sum("count") / _BUCKETS).scalar()
    rows_per_salt = F.greatest(
        skew_threshold, F.lit(max_group_rows(buckets.sparkSession))
    )
    return counts_df.select(
        "_bucket", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    ).filter(F.col("_salts") > 1)


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(_ROW_BYTES),
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= max_broadcast_bytes(df.sparkSession)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            _FIELD_BYTES,
        )
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_bytes(F.to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)) + _FIELD_BYTES
    return _FIELD_BYTES
