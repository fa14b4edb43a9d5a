"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import reranking
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.queries import embedding_neighbours
from skyledger.llm.stable_hashing import PStableLSH, perturbations
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import group_rows, collect_rows, read_table_rows, collect_values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, **options):
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), **options
    )


def validate_and_compute_recall(result, rows, k=20):
    """Validate ranks, ordering and scores, then return recall@k."""
    vectors = dict(rows)
    matches_by_query = group_rows(collect_rows(result), lambda row: row["query_id"])
    hits = 0
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    assert matches_by_query.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query_id, matches in matches_by_query.items():
        scores = dict(
            zip(ids.tolist(), np.cumsum(matrix * vectors[query_id], axis=1)[:, -1])
        )
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        match_ids = {row["vec_id"] for row in matches}
        expected = [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(filter(match_ids.__contains__, ranked_ids), 1)
        ]
        assert (
            sorted((row["rank"], row["vec_id"], row["score"]) for row in matches)
            == expected
            and len(matches) == k
        )
        hits += len(match_ids.intersection(ranked_ids[:k]))
    return hits / (k * len(matches_by_query))


def test_perturbations_start_at_query_bucket_and_never_cross_both_slot_boundaries():
    masks = perturbations(2, 100)
    assert masks[:3].tolist() == [[0, 0, 0, 0], [1, 0, 0, 0], [0, 1, 0, 0]]
    assert (
        len(np.unique(masks, axis=0)) == len(masks) == 9
        and not (masks & masks[:, ::-1]).any()
    )


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((3000, 16))
    neighbours = queries + 0.3 * rng.standard_normal(queries.shape)
    index = PStableLSH(
        dimension=16, longest=1.0, width=1.0, hashes=8, tables=1, probes=32
    )
    hits = (
        index.probed_buckets(queries, 0)
        == index.buckets(neighbours / np.linalg.norm(neighbours, axis=1)[:, None], 0)[
            :, None
        ]
    )
    hits_by_quartile = hits.sum(axis=0).reshape(4, -1).sum(axis=1).tolist()
    assert (
        hits_by_quartile == sorted(hits_by_quartile, reverse=True)
        and hits.sum(axis=0).argmax() == 0
    )


@pytest.mark.parametrize(
    "session, cell_rows", [("spark", 2**15), ("crowded_spark", 30)]
)
def test_recall_with_varying_norms_and_one_third_near_duplicates(
    request, session, cell_rows
):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::6], matrix[3::6] = matrix[0], matrix[0] + 1e-6 * matrix[3::6]
    rows = list(enumerate(matrix.tolist()))
    assert (
        validate_and_compute_recall(
            search(request.getfixturevalue(session), rows, cell_rows=cell_rows), rows
        )
        >= 0.9
    )


def test_reranking_in_small_batches_breaks_ties_by_id(monkeypatch):
    monkeypatch.setattr(reranking, "_PAIRS_AT_ONCE", 50)
    candidates = pa.table(
        {"vec_id": range(300, 0, -1), "embedding": [[1.0, n] for n in range(300)]}
    )
    queries = pa.table({"vec_id": [2, 1000], "embedding": [[2.0], [-1.0]]})
    candidate_blocks = [
        (np.arange(2), slice(start, start + 60)) for start in range(0, 300, 60)
    ]
    actual = reranking.top_k_matches(
        queries, candidates, 2, candidate_blocks, k=2
    ).to_pydict()
    assert actual == {
        "query_id": [2, 2, 1000, 1000],
        "vec_id": [1, 3, 1, 2],
        "score": [2.0, 2.0, -1.0, -1.0],
    }


def test_retries_queries_with_too_few_matches(spark):
    rows = list(enumerate(np.random.default_rng(2).standard_normal((60, 8)).tolist()))
    assert (
        validate_and_compute_recall(
            search(spark, rows, recall=0.01, tables=1, probes=1), rows
        )
        > 0
    )


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (2, [3.0]),
        (1, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * index, vector) for index, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result = nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0)
    )
    assert collect_values(result, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_no_matches_returns_empty_result_with_expected_schema(spark, rows):
    result = search(spark, rows)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert result.count() == 0


def test_query_meets_recall_target(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(corpus_dir, "embeddings")
    ]
    assert (
        validate_and_compute_recall(embedding_neighbours(spark, corpus_dir), rows)
        >= 0.9
    )
