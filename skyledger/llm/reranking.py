"""Exact top-k inner product search over each query's candidate rows, one bucket at a time."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

MATCH_SCHEMA = "query_id long, vec_id long, score double"

_PAIRS_AT_ONCE = 2**20


def to_embedding_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    """Convert the ``embedding`` column to a double-precision matrix, zero-padding short vectors."""
    vectors = rows["embedding"].combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def top_k_matches(
    queries: pa.Table,
    rows: pa.Table,
    dimension: int,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches as ``MATCH_SCHEMA``. A probe pairs query indices with a slice of rows.

    Candidates are selected by matrix multiplication, with a rounding tolerance because its summation order can
    vary. They are then rescored by summing left to right, so that a pair gets the same score in every task.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = to_embedding_matrix(queries, dimension)
    row_matrix = to_embedding_matrix(rows, dimension)
    max_norm = np.linalg.norm(row_matrix, axis=1).max(initial=0)
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * max_norm
        * np.linalg.norm(query_matrix, axis=1)
    )
    top_scores = np.full((len(query_matrix), k), -np.inf)

    def score_threshold(query_idx: np.ndarray) -> np.ndarray:
        return top_scores[query_idx, 0] - tolerance[query_idx]

    def rerank(candidates: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, row_idx, approx_score = map(np.concatenate, zip(*candidates))
        query_idx, row_idx = (
            indices[approx_score >= score_threshold(query_idx)]
            for indices in (query_idx, row_idx)
        )
        score = sum(
            query_matrix[query_idx, axis] * row_matrix[row_idx, axis]
            for axis in range(dimension)
        )
        order = np.lexsort((row_ids[row_idx], -score, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[top_k], row_idx[top_k], score[top_k]

    buffer = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    num_pending = 0
    for query_indices, row_slice in probes:
        for batch in np.array_split(
            query_indices,
            math.ceil(len(query_indices) * len(row_ids[row_slice]) / _PAIRS_AT_ONCE)
            or 1,
        ):
            is_not_self = query_ids[batch, None] != row_ids[row_slice]
            products = np.where(
                is_not_self, query_matrix[batch] @ row_matrix[row_slice].T, -np.inf
            )
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], products]), -k, axis=1
            )[:, -k:]
            query_offsets, row_offsets = np.nonzero(
                is_not_self & (products >= score_threshold(batch)[:, None])
            )
            buffer.append(
                (
                    batch[query_offsets],
                    row_slice.start + row_offsets,
                    products[query_offsets, row_offsets],
                )
            )
            if (num_pending := num_pending + len(row_offsets)) > _PAIRS_AT_ONCE:
                buffer, num_pending = [rerank(buffer)], 0
    best_query, best_row, scores = rerank(buffer)
    return pa.record_batch(
        {
            "query_id": query_ids[best_query],
            "vec_id": row_ids[best_row],
            "score": scores,
        }
    )
