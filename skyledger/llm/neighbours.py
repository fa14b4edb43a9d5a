"""Approximate maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

Each vector is hashed to one bucket per hash table, and each query is sent to every bucket it probes. Buckets are
partitioned into cells of bounded size. A task scores the candidates in a cell exactly, and the per-cell top-k
results are then merged.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import map_group_chunks
from skyledger.llm.frames import is_sampled
from skyledger.llm.reranking import MATCH_SCHEMA, to_embedding_matrix, top_k_matches
from skyledger.llm.stable_hashing import PStableLSH
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize

logger = logging.getLogger(__name__)

_MAX_HASHES = 32
_WIDTH_PER_DISTANCE = 2.5
_MIN_DISTANCE = 1e-3
_ROWS_PER_BATCH = 2048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    probes: int = 128,
    sample_queries: int = 200,
    cell_rows: int = 2**15,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``, ``vec_id`` and
    ``score``, and a query never matches a vector with the same id. Scores are summed from left to right in double
    precision, and ties are broken by ascending id.

    The index is tuned on at most ``sample_queries`` queries, using brute-force search as the ground truth, to the
    finest buckets that still reach ``recall``. A query with fewer than ``k`` matches is retried with coarser buckets
    until it has ``k`` or has searched every vector. Each task holds about ``cell_rows`` vectors and as many queries.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded, duplicate rows are removed and other columns are ignored. The result is empty
    if either input is empty.
    """
    if min(k, tables, probes, sample_queries, cell_rows) < 1:
        raise ValueError(
            "k, tables, probes, sample_queries and cell_rows must be at least 1"
        )
    corpus = materialize(_drop_excess_duplicates(_filter_valid_vectors(vectors), k))
    pending_queries = materialize(_filter_valid_vectors(queries).distinct())
    vector_count, dimension, max_norm = corpus.agg(
        F.count("*"), F.max(F.size("embedding")), F.max("norm")
    ).first()
    query_count, query_dimension = pending_queries.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not vector_count or not query_count:
        return _rank_top_k(corpus.sparkSession.createDataFrame([], MATCH_SCHEMA), k)
    initial_index = PStableLSH(
        max(dimension, query_dimension), max_norm, 1.0, 1, tables, probes
    )
    id_hash = F.xxhash64("vec_id")
    sample = (
        pending_queries.filter(is_sampled(id_hash, 2 * sample_queries / query_count))
        .orderBy(id_hash)
        .limit(sample_queries)
    )
    index = _fit_index(initial_index, corpus, sample, k, recall)
    results = []
    while True:
        matches = materialize(
            _rank_top_k(
                _search_index(
                    index,
                    corpus,
                    pending_queries,
                    k,
                    math.ceil(vector_count / cell_rows),
                    cell_rows,
                ),
                k,
            )
        )
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending_queries = materialize(
            pending_queries.join(
                completed_ids, F.col("vec_id") == F.col("query_id"), "anti"
            )
        )
        if not index.hashes or pending_queries.isEmpty():
            return reduce(DataFrame.union, results, matches)
        results.append(matches.join(completed_ids, "query_id", "semi"))
        index = replace(
            index,
            hashes=index.hashes // 4,
            tables=index.tables if index.hashes >= 4 else 1,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = df.select(F.col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    return vectors.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct embedding.

    Identical vectors tie on score, so only the ``k`` smallest ids can be returned. The extra id replaces a query's
    excluded self-match.
    """
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _fit_index(
    index: PStableLSH, corpus: DataFrame, sample: DataFrame, k: int, recall: float
) -> PStableLSH:
    query_table = sample.toArrow().sort_by("vec_id")
    query_ids = query_table["vec_id"].to_numpy()
    query_vectors = to_embedding_matrix(query_table, index.dimension)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(query_table)), slice(0, len(batch)))]
            yield top_k_matches(
                query_table, pa.table(batch), query_vectors.shape[1], all_pairs, k
            )

    # Safe to broadcast: there are at most k matches per sampled query.
    matches = F.broadcast(
        _rank_top_k(corpus.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
    )
    ground_truth = corpus.join(matches, "vec_id").toArrow()
    if not ground_truth.num_rows:
        return index
    query_indices = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    neighbours = to_embedding_matrix(ground_truth, index.dimension)
    cosines = (
        ground_truth["score"].to_numpy()
        / np.linalg.norm(query_vectors, axis=1)[query_indices]
        / index.longest
    )
    distance = math.sqrt(
        max(2 - 2 * np.quantile(cosines, 1 - recall), _MIN_DISTANCE**2)
    )

    def measure_recall(lsh: PStableLSH) -> float:
        collisions = [
            (
                lsh.probed_buckets(query_vectors, table)[query_indices]
                == lsh.buckets(neighbours, table)[:, None]
            ).any(axis=1)
            for table in range(lsh.tables)
        ]
        return float(np.any(collisions, axis=0).mean())

    index = replace(index, width=_WIDTH_PER_DISTANCE * distance)
    while (
        index.hashes < _MAX_HASHES
        and measure_recall(finer_index := replace(index, hashes=index.hashes + 1))
        >= recall
    ):
        index = finer_index
    logger.info(
        "%s reaches a recall of %.3f on %d queries",
        index,
        measure_recall(index),
        len(query_ids),
    )
    return index


def _search_index(
    index: PStableLSH,
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    num_cells: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from every cell it probes.

    In a skewed cell, vectors and queries are salted into blocks, and each vector/query block pair forms a tile.
    """
    assignments = _replicate_to_cells(index, corpus, False, num_cells).union(
        _replicate_to_cells(index, queries, True, num_cells)
    )
    row_counts = (F.count_if(~F.col("is_query")), F.count_if("is_query"))
    block_counts = [
        F.greatest(F.round(count / cell_rows), F.lit(1)).cast("int")
        for count in row_counts
    ]
    skewed_cells = materialize(
        assignments.groupBy("cell")
        .agg(F.array(*block_counts).alias("blocks"))
        .filter(F.array_max("blocks") > 1)
    )
    side = F.col("is_query").cast("int")
    num_blocks, num_other_blocks = (
        F.coalesce(F.col("blocks")[i], F.lit(1)) for i in (side, 1 - side)
    )
    other_salt = F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    replicated = join_lookup(assignments, skewed_cells, ["cell"]).withColumn(
        "other", other_salt
    )
    salt = F.pmod(F.hash("vec_id"), num_blocks)
    tile = F.when(F.col("is_query"), F.xxhash64("cell", "other", salt)).otherwise(
        F.xxhash64("cell", salt, "other")
    )
    tiles = replicated.select(
        tile.alias("tile"), "is_query", "vec_id", "embedding", "buckets"
    )
    return map_group_chunks(
        tiles,
        "tile",
        1,
        partial(_search_tile, dimension=index.dimension, k=k),
        MATCH_SCHEMA,
    )


def _replicate_to_cells(
    index: PStableLSH, df: DataFrame, is_query: bool, num_cells: int
) -> DataFrame:
    """Replicate each row to every ``cell`` containing ``buckets`` that it hashes to or probes."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        ):
            matrix = to_embedding_matrix(pa.table(chunk), index.dimension)
            for table in range(index.tables):
                buckets = (
                    index.probed_buckets(matrix, table)
                    if is_query
                    else index.buckets(matrix, table)[:, None]
                )
                row_cell_keys = (
                    np.arange(len(matrix))[:, None] * num_cells
                    + (buckets >> 32) % num_cells
                ).ravel()
                order = np.argsort(row_cell_keys, kind="stable")
                unique_keys, offsets = np.unique(
                    row_cell_keys[order], return_index=True
                )
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(order)), buckets.ravel()[order]
                )
                replicated = chunk.take(unique_keys // num_cells).append_column(
                    "cell", pa.array(table * num_cells + unique_keys % num_cells)
                )
                yield replicated.append_column("buckets", bucket_lists)

    embedding_type = df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, cell long, buckets array<long>"
    return (
        df.select("vec_id", "embedding")
        .mapInArrow(assign_cells, schema)
        .withColumn("is_query", F.lit(is_query))
    )


def _search_tile(tile: pa.Table, dimension: int, k: int) -> pa.RecordBatch:
    is_query = tile["is_query"].to_numpy()
    vectors = tile.filter(~is_query)
    queries = tile.filter(is_query)
    (vector_buckets, vector_indices), (query_buckets, query_indices) = _sort_by_bucket(
        vectors
    ), _sort_by_bucket(queries)
    shared_buckets = np.intersect1d(vector_buckets, query_buckets)

    def get_slices(buckets: np.ndarray) -> Iterator[slice]:
        return map(
            slice,
            np.searchsorted(buckets, shared_buckets, "left"),
            np.searchsorted(buckets, shared_buckets, "right"),
        )

    candidate_blocks = (
        (query_indices[query_slice], vector_slice)
        for query_slice, vector_slice in zip(
            get_slices(query_buckets), get_slices(vector_buckets)
        )
    )
    return top_k_matches(
        queries, vectors.take(vector_indices), dimension, candidate_blocks, k
    )


def _sort_by_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``buckets`` and return the sorted bucket ids with their parent row indices."""
    bucket_lists = table["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    order = np.argsort(buckets)
    return buckets[order], bucket_lists.value_parent_indices().to_numpy()[order]
