"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from skyledger.workspace import write_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_values


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    question = generate_text(500, 15)
    table(spark, "item_id long, text string", [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    languages = list(SYLLABLES) * 20
    clean = [
        (n, generate_text(n, 60, lang), lang, "abc"[n % 3])
        for n, lang in enumerate(languages)
    ]
    clean += [
        (None, generate_text(100, 60), None, None),
        (101, generate_text(101, 20_000), "en", "c"),
    ]
    unknown_language = [
        (200, None, "en", "a"),
        (201, "", None, None),
        (202, "123 456", "en", "a"),
    ]
    duplicates = [
        clean[0],
        (300, clean[0][1].upper(), "en", "b"),
        (301, f"{clean[-1][1]} thing", "en", "a"),
    ]
    contaminated = [(400, f"{generate_text(400, 40)} {question}", "en", "a")]
    input_df = with_conflicting_columns(
        table(
            spark, DOCUMENT_SCHEMA, clean + unknown_language + duplicates + contaminated
        )
    )

    docs_df, id_counts = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        id_counts[name] = Counter(collect_values(docs_df, "doc_id"))
        if name != "sharding":
            assert docs_df.columns == input_df.columns
            assert_conflicting_columns_preserved(docs_df)

    assert id_counts["language_id"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert id_counts["simhash_near_dedup"] == Counter(
        row[0] for row in clean + contaminated
    )
    assert id_counts["benchmark_decontamination"] == Counter(row[0] for row in clean)
    assert (
        id_counts["source_mixing"].keys()
        <= id_counts["benchmark_decontamination"].keys()
    )
    assert (
        id_counts["source_mixing"][0] == max(id_counts["source_mixing"].values()) == 3
    )
    assert id_counts["sharding"] == id_counts["source_mixing"]
    shard_sizes = Counter(collect_values(docs_df, "shard"))
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_end_to_end_run_preserves_document_text(spark, corpus_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(corpus_dir, "documents")
    }
    rows = collect_rows(corpus_pipeline.run(spark, corpus_dir))
    assert len(rows) > len(docs_by_id) / 2
    assert all(docs_by_id[row["doc_id"]].items() <= row.items() for row in rows)
    assert len({row["text"] for row in rows}) == len({row["doc_id"] for row in rows})
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)
