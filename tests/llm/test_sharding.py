"""Tests for Hilbert curve sharding."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from skyledger.llm.queries import hilbert_shards
from skyledger.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, read_table_rows, collect_values

POINT_SCHEMA = "doc_id long, x long, y string, bytes long"


def collect_shards(df):
    """Return the rows grouped by shard, asserting that each shard's slots are contiguous from zero."""
    shards = group_rows(
        sorted(collect_rows(df), key=lambda row: (row["shard"], row["slot"])),
        lambda row: row["shard"],
    )
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = table(
        spark,
        POINT_SCHEMA,
        [(16 * x + y, x**3, f"{y:02}") for x, y in product(range(16), repeat=2)],
    )
    manifest = collect_rows(
        write_shards(
            assign_shards(grid, ["x", "y"], 16), ["x", "y"], str(tmp_path / "shards")
        )
    )
    assert [shard["rows"] for shard in manifest] == [16] * 16
    assert sum(shard["min_x"] <= 125 <= shard["max_x"] for shard in manifest) == 4
    assert sum(shard["min_y"] <= "09" <= shard["max_y"] for shard in manifest) == 4
    assert collect_values(
        spark.read.parquet(str(tmp_path / "shards")), *grid.columns
    ) == collect_values(grid, *grid.columns)


def test_balances_row_counts_with_nulls_and_duplicates_regardless_of_partitioning(
    either_spark,
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, 1, 2, n]), rng.choice([None, "", "b"]))
        for n in range(200)
    ]
    input_df = table(either_spark, POINT_SCHEMA, rows + [(None, 1, "b")] * 103)
    shards = collect_shards(assign_shards(input_df, ["x", "y"], 7))
    assert sorted(map(len, shards.values())) == [43] * 5 + [44] * 2
    curve_indices = [row["curve_index"] for rows in shards.values() for row in rows]
    assert curve_indices == sorted(curve_indices)
    assert shards == collect_shards(
        assign_shards(input_df.repartition(3, "x"), ["x", "y"], 7)
    )


def test_balances_weights_across_shards(either_spark):
    rows = [(n, n % 37, None, None if n == 5 else 1 + n % 37) for n in range(500)]
    shards = collect_shards(
        assign_shards(
            table(either_spark, POINT_SCHEMA, rows), ["x", "y"], 8, weight="bytes"
        )
    )
    totals = [sum(row["bytes"] or 1 for row in shards[shard]) for shard in range(8)]
    assert all(abs(total - sum(totals) / 8) <= 37 for total in totals)


@pytest.mark.parametrize("weight", [None, "bytes"])
def test_handles_few_rows_long_values_conflicting_columns_and_empty_input(
    spark, weight
):
    input_df = with_conflicting_columns(
        table(spark, POINT_SCHEMA, [(1, 1, "a" * 10**6, 1), (2, 2, "b", 1)])
    )
    result = assign_shards(input_df, ["x", "y"], 16, weight=weight)
    assert_conflicting_columns_preserved(result)
    assert list(map(len, collect_shards(result).values())) == [1, 1]
    assert assign_shards(input_df.limit(0), ["x", "y"], 16, weight=weight).count() == 0


def test_query_assigns_every_document_to_a_shard(spark, corpus_dir):
    result = hilbert_shards(spark, corpus_dir)
    shards = collect_shards(result)
    assert (
        list(shards) == list(range(16))
        and np.ptp([len(rows) for rows in shards.values()]) <= 1
    )
    contents = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(corpus_dir, "documents")
    ]
    expected = sorted(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )
    assert (
        collect_values(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
