"""Test that the skew-handling operators match brute-force results on both their small-data and large-data paths."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.scaling.components import connected_components
from skyledger.operators.scaling.joins import (
    join_lookup,
    join_sparse_lookup,
    filter_by_keys,
)
from skyledger.operators.scaling.key_filter import split_by_bloom_filter
from skyledger.operators.scaling.limits import cap_rows
from skyledger.operators.scaling.order_statistics import (
    exact_percentiles,
    rank_descending,
)
from skyledger.operators.scaling.partitioning import with_range_slices
from skyledger.operators.scaling.runs import find_gaps, find_runs
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    group_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)

ITEM_SCHEMA = build_schema(
    id=LONG, key=STRING, time=TIMESTAMP, value=DOUBLE, state=STRING, copies=LONG
)
LOOKUP_SCHEMA = build_schema(key=STRING, label=STRING)


@pytest.fixture(scope="module")
def items():
    """Return skewed rows: half share one hot key, timestamps and values repeat, and one state has a long run."""
    rng = random.Random(5)
    return [
        {
            "id": i,
            "key": rng.choice(["busy"] * 5 + ["a", "b", "", None, f"rare {i}"]),
            "time": at(minutes=i // 3 + 90 * (i // 250)),
            "value": rng.choice(
                [
                    0.0,
                    -0.0,
                    2.5,
                    2.5001,
                    -1e12,
                    1e-12,
                    None,
                    rng.gauss(0, 9),
                    rng.gauss(0, 9),
                ]
            ),
            "state": "on" if 150 < i < 420 or rng.random() < 0.3 else "off",
            "copies": rng.randint(1, 4),
        }
        for i in range(600)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_matches_each_row_once(either_spark, items, how):
    labels = {"busy": "B", None: "N", "": "E", "unused": "U"}
    lookup_df = create_df(
        either_spark,
        [{"key": key, "label": label} for key, label in labels.items()],
        LOOKUP_SCHEMA,
    )
    joined_df = join_lookup(
        create_df(either_spark, items, ITEM_SCHEMA), lookup_df, ["key"], how
    )
    expected = [
        (row["id"], labels.get(row["key"]))
        for row in items
        if how == "left" or row["key"] in labels
    ]
    assert collect_values(joined_df, "id", "label") == expected


def test_large_lookup_uses_sort_merge_join_and_splits_hot_key(crowded_spark, items):
    lookup_df = create_df(crowded_spark, [{"key": "busy", "label": "B"}], LOOKUP_SCHEMA)
    joined_df = join_lookup(
        create_df(crowded_spark, items, ITEM_SCHEMA).repartition(8),
        lookup_df,
        ["key"],
        "inner",
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert len(set(collect_values(joined_df, F.spark_partition_id()))) > 2


@pytest.mark.parametrize(
    "labels", [{}, {"a": "A"}, {"busy": "B", None: "N", "": "E", "unused": "U"}]
)
def test_join_sparse_lookup_keeps_unmatched_rows(either_spark, items, labels):
    lookup_df = create_df(
        either_spark,
        [{"key": key, "label": label} for key, label in labels.items()],
        LOOKUP_SCHEMA,
    )
    joined_df = join_sparse_lookup(
        create_df(either_spark, items, ITEM_SCHEMA), lookup_df, ["key"]
    )
    assert joined_df.columns == [*ITEM_SCHEMA.names, "label"]
    assert collect_values(joined_df, "id", "label") == [
        (row["id"], labels.get(row["key"])) for row in items
    ]


@pytest.mark.parametrize("keys, is_screened", [(1000, True), (2**21, False)])
def test_join_sparse_lookup_scans_twice_only_if_keys_fit_bloom_filter(
    crowded_spark, keys, is_screened
):
    lookup_df = crowded_spark.range(keys).withColumn("found", F.lit(True))
    joined_df = join_sparse_lookup(crowded_spark.range(-2, 2), lookup_df, ["id"])
    assert ("Union" in get_physical_plan(joined_df)) == is_screened
    assert collect_values(joined_df, "id", "found") == [
        (-2, None),
        (-1, None),
        (0, True),
        (1, True),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_keys = 2**20
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(2 * num_keys),
        spark.range(num_keys),
        F.xxhash64("id"),
        filter_bytes=2 * num_keys,
    )
    positives, true_positives = candidate_df.agg(
        F.count("*"), F.count_if(F.col("id") < num_keys)
    ).first()
    assert true_positives == num_keys < positives < 1.04 * num_keys
    assert unmatched_df.count() == 2 * num_keys - positives


def test_filter_by_keys_keeps_each_matching_row_once(either_spark, items):
    keys_df = create_df(
        either_spark,
        [{"key": key} for key in ("busy", "busy", None, "unused")],
        LOOKUP_SCHEMA,
    )
    matched_df = filter_by_keys(
        create_df(either_spark, items, ITEM_SCHEMA), keys_df, ["key"]
    )
    assert collect_values(matched_df, "id") == [
        row["id"] for row in items if row["key"] in ("busy", None)
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_rank_descending_matches_brute_force(crowded_spark, items, by):
    def compute_expected_rank(row):
        group_values = [
            other["value"]
            for other in items
            if all(other[name] == row[name] for name in by)
        ]
        return 1 + sum(
            value is not None and (row["value"] is None or value > row["value"])
            for value in group_values
        )

    ranked_df = rank_descending(
        create_df(crowded_spark, items, ITEM_SCHEMA), ["value"], "rank", by
    )
    assert collect_values(ranked_df, "id", "rank") == [
        (row["id"], compute_expected_rank(row)) for row in items
    ]


@pytest.mark.parametrize("occurrences", [None, "copies"])
def test_percentiles_are_exact(either_spark, items, occurrences):
    fractions = {"least": 0, "median": 0.5, "p95": 0.95, "greatest": 1}
    percentiles_df = exact_percentiles(
        create_df(either_spark, items, ITEM_SCHEMA),
        ["key"],
        "value",
        fractions,
        F.count("*").alias("n"),
        occurrences=occurrences,
    )
    expected = []
    for key, rows in group_rows(
        (row for row in items if row["value"] is not None), lambda row: row["key"]
    ).items():
        values = [row["value"] for row in rows for _ in range(row.get(occurrences, 1))]
        quantiles = {
            name: float(np.quantile(values, fraction))
            for name, fraction in fractions.items()
        }
        expected.append({"key": key, "n": len(rows)} | quantiles)
    assert_same_rows(collect_rows(percentiles_df), expected)


def test_window_over_range_slices_has_balanced_partitions(crowded_spark, items):
    sliced_df = with_range_slices(
        create_df(crowded_spark, items, ITEM_SCHEMA), "key", "time"
    )
    numbered_df = sliced_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("key", "slice").orderBy("time")),
    )
    partition_sizes = Counter(
        partition
        for partition, _ in collect_values(
            numbered_df, F.spark_partition_id(), "number"
        )
    )
    assert (
        len(partition_sizes) == 7
        and max(partition_sizes.values()) <= 1.2 * len(items) / 7
    )


def brute_force_runs(rows, max_gap_seconds):
    runs = []
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        gap = (row["time"] - runs[-1][-1]["time"]).total_seconds() if runs else None
        if (
            runs
            and runs[-1][-1]["state"] == row["state"]
            and (max_gap_seconds is None or gap <= max_gap_seconds)
        ):
            runs[-1].append(row)
        else:
            runs.append([row])
    for run, next_run in pairwise([*runs, [{"time": None, "state": None}]]):
        yield run[0]["id"], run[-1]["time"], len(run), next_run[0]["time"], next_run[0][
            "state"
        ]


@pytest.mark.parametrize(
    "max_gap_seconds, min_length", [(None, 1), (None, 3), (120, 1)]
)
def test_finds_runs_across_slice_boundaries(
    either_spark, items, max_gap_seconds, min_length
):
    df = create_df(either_spark, items, ITEM_SCHEMA)
    meets_min_length = F.col("length") >= min_length
    runs_df = find_runs(
        df, ["key"], "time", "state", ["id"], max_gap_seconds, keep=meets_min_length
    )
    groups = group_rows(items, lambda row: row["key"]).values()
    expected = [
        run
        for group in groups
        for run in brute_force_runs(group, max_gap_seconds)
        if run[2] >= min_length
    ]
    assert collect_values(
        runs_df, "id", "ended_at", "length", "next_at", "next_value"
    ) == sorted(expected)


def test_finds_gaps_across_slice_boundaries(crowded_spark, items):
    expected = [
        {"key": key, "time": later, "seconds": (later - earlier).total_seconds()}
        for key, rows in group_rows(items, lambda row: row["key"]).items()
        for earlier, later in pairwise(sorted({row["time"] for row in rows}))
    ]
    assert_same_rows(
        collect_rows(
            find_gaps(create_df(crowded_spark, items, ITEM_SCHEMA), ["key"], "time")
        ),
        expected,
    )


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    chain = range(40)
    star = range(100, 130)
    singleton = range(200, 201)
    pairs = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (singleton[0], singleton[0]),
    ]
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in pairs], build_schema(a=LONG, b=LONG)
    )
    labelled_nodes = collect_values(connected_components(edges_df), "component", "node")
    components = [
        [node for _, node in members]
        for _, members in groupby(labelled_nodes, lambda pair: pair[0])
    ]
    assert components == [list(chain), list(star), list(singleton)]


@pytest.mark.parametrize("cap", [0, 1, 777, 4_999, 5_000, 10**9])
def test_cap_rows_returns_exact_count_without_duplicates(spark, cap):
    ids = collect_values(cap_rows(spark.range(0, 5_000, 1, 6), cap), "id")
    assert len(ids) == len(set(ids)) == min(cap, 5_000)


def test_cap_rows_avoids_single_partition_shuffle(crowded_spark):
    capped_df = cap_rows(crowded_spark.range(0, 5_000, 1, 6), 4_000)
    assert "SinglePartition" not in get_physical_plan(capped_df)
    assert len(set(collect_values(capped_df, F.spark_partition_id()))) > 1
