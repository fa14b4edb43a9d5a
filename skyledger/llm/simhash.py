"""Near-duplicate clustering with SimHash (Charikar, 2002) and exact Hamming distance search over fingerprints.

Candidate fingerprints are grouped into tiles, which are compared using bit slicing.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.llm.batches import map_group_chunks
from skyledger.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs, pack_bits
from skyledger.llm.frames import document_key, replicate_documents
from skyledger.llm.pigeonholes import assign_comparison_tiles
from skyledger.llm.text import null_to_empty
from skyledger.operators.scaling.components import connected_components
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_CHUNK_ROWS = 2**16


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A text that is null or has no words has fingerprint zero.
    """

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.as_py().lower().split(), shingle_words)
            for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return simhash(null_to_empty(text).cast("binary"))


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2**15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits; there are no false negatives.
    Fingerprints are deduplicated first, buckets larger than ``tile_rows`` are split across tasks, and each tile
    emits at most one edge per fingerprint.

    Null and empty texts have fingerprint zero and are clustered like any other. Long texts are never truncated.
    Duplicate rows are preserved. Null IDs sort last, so a cluster has a null ID only if all its IDs are null.
    Other columns are ignored, and empty input produces empty output.
    """
    clusters = _assign_clusters(documents, shingle_words, max_distance, tile_rows)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2**15,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the lowest-ID row, with all its columns."""
    clusters = _assign_clusters(documents, shingle_words, max_distance, tile_rows)
    representatives = (
        clusters.select("leader.key").distinct().withColumn("copies", F.lit(1))
    )
    return replicate_documents(documents, document_key(), representatives)


def _compute_simhash(words: list[bytes], shingle_words: int) -> np.uint64:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return pack_bits(2 * bit_counts > len(hashes))


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {BITS - 1}"
        )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(documents.select(document_key().alias("key"), fingerprint_col))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    tiles = assign_comparison_tiles(distinct, max_distance, tile_rows)
    edges = map_group_chunks(
        tiles,
        "tile",
        _CHUNK_ROWS,
        partial(_spanning_edges, radius=max_distance),
        "a long, b long",
    )
    components = connected_components(materialize(edges.distinct())).toDF(
        "fingerprint", "component"
    )
    labelled = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = materialize(
        labelled.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    assignments = materialize(
        join_lookup(labelled.drop("leader"), representatives, ["component"]).drop(
            "component"
        )
    )
    return join_lookup(rows, assignments, ["fingerprint"])


def _spanning_edges(portion: pa.Table, radius: int) -> pa.RecordBatch:
    """Return edges from each fingerprint to the smallest one in its connected component within the tile."""
    portion = portion.sort_by([("tile", "ascending"), ("fingerprint", "ascending")])
    tiles = portion["tile"].to_numpy()
    fingerprints = portion["fingerprint"].to_numpy()
    roots = np.arange(len(tiles))
    for src, dst in find_hamming_pairs(
        fingerprints.view(np.uint64), np.searchsorted(tiles, tiles, "right"), radius
    ):
        roots = _union_components(roots, src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
