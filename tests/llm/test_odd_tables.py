"""Tests for every query on empty tables and null rows, with extra input columns that conflict with output names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA, table
from tests.support import collect_rows, create_session

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each query for an all-null input row.
EXPECTED_FOR_NULLS = {
    queries.url_verdicts: {"host": "", "path": "", "rule": None, "verdict": "allow"},
    queries.benchmark_overlap: {
        "n_words": 0,
        "n_hit": 0,
        "items_sha256": EMPTY_SHA256,
        "contaminated": False,
    },
    queries.simhash_classes: {"fingerprint": "0" * 16, "component_id": None},
    queries.repeated_passages: {
        "n_bytes": 0,
        "n_removed": 0,
        "n_spans": 0,
        "kept_sha256": EMPTY_SHA256,
    },
    queries.embedding_neighbours: None,
    queries.personal_data: {
        "n_email": 0,
        "n_card": 0,
        "base_sha256": EMPTY_SHA256,
        "spans": "",
    },
    queries.hilbert_shards: {
        "size": 1,
        "text_crc32": 0,
        "law": "rows",
        "shard": 0,
        "slot": 0,
    },
    queries.source_mix: {"size": 0, "source_size": 0, "target": 0.0, "taken": 0},
    queries.document_languages: {"held_out": True, "lang_pred": "und", "score": 0.0},
}


@pytest.mark.parametrize("rows", [[], [()]], ids=["empty", "nulls"])
def test_every_query_handles_empty_and_null_input(spark, tmp_path, rows):
    conflicting_columns = {
        name: F.lit("clash")
        for expected in EXPECTED_FOR_NULLS.values()
        for name in expected or ("rank", "query_id")
    }
    for name, schema in SCHEMAS.items():
        table(spark, schema, rows).withColumns(conflicting_columns).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = pool.map(
            lambda query: collect_rows(query(create_session(spark, {}), str(tmp_path))),
            EXPECTED_FOR_NULLS,
        )
    for (query, expected), actual_rows in zip(EXPECTED_FOR_NULLS.items(), results):
        expected_rows = [expected] if rows and expected else []
        assert [
            {name: row[name] for name in expected} for row in actual_rows
        ] == expected_rows, query.__name__
