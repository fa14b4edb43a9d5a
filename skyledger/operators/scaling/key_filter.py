"""A fixed-size split-block Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame of blocks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import materialize

# A key sets one bit in each word of its block.
_WORD_COLUMNS = [f"_word_{index}" for index in range(4)]
_BIT_INDEX_WIDTH = 6

# Broadcast size of one block: its words, its index and the row overhead.
_BLOCK_BYTES = 72
_MIN_BLOCKS = 2**14

# At this load the false positive rate is about 50%.
_MAX_KEYS_PER_BLOCK = 120


def is_selective(num_keys: int, filter_bytes: int) -> bool:
    """Return whether a filter with ``num_keys`` keys rejects enough rows to be worth building."""
    return num_keys <= _block_count(filter_bytes) * _MAX_KEYS_PER_BLOCK


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column, filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into the rows whose 64-bit ``key_hash`` may occur in ``build_df`` and the rest.

    ``probe_df`` is not shuffled. Regardless of key count, the broadcast is capped at ``filter_bytes`` or about
    1 MB, whichever is larger. At two bytes per key the false positive rate is about 3%. More keys only raise it.
    """
    # Unlike modulo, multiply-shift is non-nullable, so Spark doesn't hash each key again for a null check.
    block_index = F.shiftrightunsigned(
        F.shiftrightunsigned("_hash", 32) * _block_count(filter_bytes), 32
    )
    masks = {word: _bit_mask(index) for index, word in enumerate(_WORD_COLUMNS)}

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumn("_block", block_index)

    blocks_df = materialize(
        assign_blocks(build_df)
        .groupBy("_block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    might_contain = F.coalesce(
        reduce(
            and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        ),
        F.lit(False),
    )
    joined_df = assign_blocks(probe_df).join(F.broadcast(blocks_df), "_block", "left")
    return tuple(
        joined_df.filter(condition).drop("_hash", "_block", *_WORD_COLUMNS)
        for condition in (might_contain, ~might_contain)
    )


def _block_count(filter_bytes: int) -> int:
    return max(filter_bytes // _BLOCK_BYTES, _MIN_BLOCKS)


def _bit_mask(word_index: int) -> Column:
    bit_index = F.shiftrightunsigned("_hash", word_index * _BIT_INDEX_WIDTH).bitwiseAND(
        2**_BIT_INDEX_WIDTH - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
