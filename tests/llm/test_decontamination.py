"""Test benchmark decontamination against brute-force and DuckDB reference implementations."""

import random
import re

import duckdb
import pytest

from skyledger.llm.decontamination import decontaminate, mark_contamination
from skyledger.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from skyledger.sources.dataset import table_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_values

BENCHMARK_SCHEMA = "item_id long, text string"

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size):
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        n = min(ngram_size, len(item_tokens))
        item_ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + n]) in item_ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("set_bytes", [2**20, 1000])
def test_overlap_matches_brute_force_regardless_of_set_size_limit(
    either_spark, set_bytes
):
    rng = random.Random(1)

    def make_text(n):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7"]) + rng.choice(" _\n,")
            for _ in range(n)
        )

    items = [
        *enumerate(make_text(n) for n in (2, 3, 4, 9, 14, 14)),
        (None, "z z"),
        (7, None),
        (8, " ,"),
        (9, "q"),
    ]
    texts = [
        *(make_text(rng.randrange(40)) for _ in range(60)),
        None,
        "",
        "z z",
        "Q",
        "Q",
        "z " * 200,
        make_text(900),
    ]
    marked_df = mark_contamination(
        documents(either_spark, texts),
        table(either_spark, BENCHMARK_SCHEMA, items * 2),
        4,
        set_bytes,
    )
    actual = {
        row["doc_id"]: (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_rows(marked_df)
    }
    assert actual == {
        doc_id: brute_force_overlap(text, items, 4) for doc_id, text in enumerate(texts)
    }


def test_removes_contaminated_spans_or_documents(either_spark):
    benchmark = table(either_spark, BENCHMARK_SCHEMA, [(1, "one two three four")])
    rows = [
        (1, "  Zero, ONE two; three. Five! two three four"),
        (None, "one two"),
        (None, "one two"),
        (3, None),
    ]
    input_df = table(either_spark, DOCUMENT_SCHEMA, rows)
    cleaned_df, filtered_df = (
        decontaminate(input_df, benchmark, mode, window=3)
        for mode in ("spans", "documents")
    )
    assert cleaned_df.columns == filtered_df.columns == input_df.columns
    assert collect_values(cleaned_df, "text") == [
        None,
        "  Zero, Five! ",
        "one two",
        "one two",
    ]
    assert collect_values(filtered_df, "text") == [None, "one two", "one two"]


def test_detects_contamination_at_end_of_long_document(spark):
    passage = generate_text(1, 12, "fr")
    filler = generate_text(2, 200_000)
    input_df = with_conflicting_columns(documents(spark, [f"{filler} {passage}"]))
    marked_df = mark_contamination(
        input_df, table(spark, BENCHMARK_SCHEMA, [(5, passage)])
    )
    assert_conflicting_columns_preserved(marked_df)
    assert collect_values(marked_df, "n_words", "n_hit", "clean_text") == [
        (200_012, 12, f"{filler} ")
    ]


def test_empty_tables(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert decontaminate(documents(spark, []), benchmark).count() == 0
    assert collect_values(
        mark_contamination(documents(spark, ["a"]), benchmark.limit(0)), "contaminated"
    ) == [False]


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(corpus_dir, name)).create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_rows(benchmark_overlap(spark, corpus_dir)), expected)
