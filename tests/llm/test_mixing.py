"""Tests for per-source targets and dependent rounding in source mixing."""

import random
from collections import Counter

import pytest

from skyledger.llm.mixing import mix_sources, plan_mix
from skyledger.llm.queries import source_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, read_table_rows, collect_values

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def corpus(spark, sizes_by_source):
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(doc_sizes)
        ],
    )


def assert_near_targets(rows):
    for source_rows in group_rows(rows, lambda row: row["source"]).values():
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            for row in source_rows
            if row["size"]
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights are B=5, a=2, b=1, é=5, null=2. B and é hit their caps first; a hits its cap after redistribution.
    input_df = corpus(spark, {"a": [100], "B": [10], None: [490], "b": [400], "é": [0]})
    targets = dict(collect_values(plan_mix(input_df, (5, 2, 1)), "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "é": 0, "a": 300, "b": 670 / 3, None: 1340 / 3}
    )


def test_named_weights_respect_max_copies_when_budget_is_unreachable(spark):
    plan = plan_mix(
        corpus(spark, {"a": [10], None: [20], "c": [70]}),
        {"a": 1, None: 1},
        budget_share=2,
        max_copies=2,
    )
    assert collect_values(plan, "source", "copies") == [(None, 2), ("a", 2), ("c", 0)]


def test_three_level_rounding_meets_targets_regardless_of_partitioning(either_spark):
    rng = random.Random(1)
    counts = {"a": 5000, "b": 900, "c": 700}
    input_df = corpus(
        either_spark,
        {
            source: [rng.randrange(40) for _ in range(count)]
            for source, count in counts.items()
        },
    )
    plan = plan_mix(input_df, (5, 2, 1))
    assert_near_targets(collect_rows(plan))
    repartitioned_plan = plan_mix(input_df.repartition(5), (5, 2, 1))
    assert collect_values(plan, "doc_id", "copies") == collect_values(
        repartitioned_plan, "doc_id", "copies"
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = collect_rows(
        plan_mix(corpus(spark, {"a": [1, 30] * 2000}), [1], budget_share=0.3)
    )
    for size_group in group_rows(rows, lambda row: row["size"]).values():
        assert sum(row["copies"] for row in size_group) / len(
            size_group
        ) == pytest.approx(0.3, abs=0.04)


def test_mix_contains_planned_copies_of_edge_case_rows(spark):
    rows = [(None, "a b", None, "x")] * 10
    rows += [
        (1, None, None, "x"),
        (2, " \n", None, None),
        (3, "w " * 300_000, None, "y"),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    plan_rows = collect_rows(plan_mix(input_df, (1,)))
    mixed_df = mix_sources(input_df, (1,))
    assert len(plan_rows) == len(rows) and mixed_df.columns == input_df.columns
    assert_near_targets(plan_rows)
    assert_conflicting_columns_preserved(mixed_df)
    assert Counter(collect_values(mixed_df, "doc_id")) == {None: 30, 3: 1}


def test_handles_empty_input(spark):
    assert mix_sources(corpus(spark, {}), (5, 2, 1)).count() == 0


def test_query_allocates_full_word_budget(spark, corpus_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(corpus_dir, "documents")
    }
    rows = [
        row | {"source": docs_by_id[row["doc_id"]]["source"]}
        for row in collect_rows(source_mix(spark, corpus_dir))
    ]
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in docs_by_id.items()
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(sum(sizes.values()))
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 3 * row["size"] for row in rows
    )
    assert_near_targets(rows)
