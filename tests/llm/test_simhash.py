"""Tests for SimHash near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyledger.llm.bit_planes import find_hamming_pairs
from skyledger.llm.pigeonholes import band_masks, assign_comparison_tiles
from skyledger.llm.queries import simhash_classes
from skyledger.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, read_table_rows, collect_values


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_clusters(texts):
    """Map each document ID in ``texts`` to its fingerprint and the smallest ID in its connected component."""
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4 and clusters[
            left
        ] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: (fingerprints[doc_id], min(clusters[doc_id])) for doc_id in texts}


def make_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous by one word, so the first and last match only transitively."""
    rng = random.Random(seed)
    words = generate_text(seed, 250).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    fingerprints = [
        base
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(300)
    ]
    stops = np.repeat([1, 64, 65, 230, 300], [1, 63, 1, 165, 70])
    actual = {
        pair
        for batch in find_hamming_pairs(
            np.array(fingerprints, np.uint64), stops, radius
        )
        for pair in zip(*batch)
    }
    pairs = ((i, j) for i, j in combinations(range(300), 2) if j < stops[i])
    assert actual == {
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11, 10**15])
def test_any_four_bit_flips_leave_at_least_one_band_unchanged(fingerprints):
    masks = band_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def build_near_duplicate_tiles(spark, varying_bits, count, tile_rows):
    """Return tiles for fingerprints that vary in only a few bits, asserting each near-duplicate pair shares a tile."""
    rng = random.Random(varying_bits)
    base = rng.getrandbits(64)
    positions = [
        63,
        *rng.sample([bit for bit in range(63) if bit % 5], varying_bits - 1),
    ]
    patterns = rng.sample(range(2**varying_bits), count)
    fingerprints = [
        base
        ^ sum((pattern >> n & 1) << position for n, position in enumerate(positions))
        for pattern in patterns
    ]
    input_df = table(
        spark,
        "fingerprint long",
        [(bits,) for bits in np.array(fingerprints, np.uint64).view(np.int64).tolist()],
    )
    assignments = collect_rows(assign_comparison_tiles(input_df, 4, tile_rows))
    rows_by_fingerprint = group_rows(
        assignments, lambda row: row["fingerprint"] % 2**64
    )
    tile_ids = {
        bits: {row["tile"] for row in rows}
        for bits, rows in rows_by_fingerprint.items()
    }
    close_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 4
    ]
    assert len(close_pairs) > 100 and all(
        tile_ids[left] & tile_ids[right] for left, right in close_pairs
    )
    return list(group_rows(assignments, lambda row: row["tile"]).values())


def test_splits_skewed_bucket_by_varying_bits(spark):
    tiles = build_near_duplicate_tiles(spark, varying_bits=26, count=3000, tile_rows=50)
    assert max(map(len, tiles)) <= 50
    assert sum(len(tile) ** 2 for tile in tiles) < 3000**2 / 5


def test_compares_blocks_pairwise_when_bands_cannot_split_bucket(spark):
    assert (
        max(
            map(
                len,
                build_near_duplicate_tiles(
                    spark, varying_bits=9, count=500, tile_rows=50
                ),
            )
        )
        < 150
    )


@pytest.mark.parametrize("session, tile_rows", [("spark", 2**15), ("crowded_spark", 3)])
def test_clusters_match_brute_force(request, session, tile_rows):
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É a",
        "é a",
        "a\u00a0b c",
        "a b c d",
        "a  b\x0bc\rD",
        generate_text(9, 70_000),
    ]
    texts = [
        *make_near_duplicate_chain(1, 60),
        *make_near_duplicate_chain(2, 40),
        *edge_cases,
    ]
    random.Random(3).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(request.getfixturevalue(session), texts), tile_rows=tile_rows
    )
    actual = {
        row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"])
        for row in collect_rows(clusters_df)
    }
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert any(
        (fingerprint ^ actual[component_id][0]).bit_count() > 4
        for fingerprint, component_id in actual.values()
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (2, first),
        (2, first),
        (None, first),
        (7, first),
        (None, second),
        (None, second),
        (2, third),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert (
        set(collect_values(deduped_df, "doc_id", "text"))
        == {(2, first), (None, second), (2, third)}
        and deduped_df.count() == 3
    )
    assert collect_values(cluster_near_duplicates(input_df), "component_id") == [
        None,
        None,
        2,
        2,
        2,
        2,
        2,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")}
    )
    actual = collect_values(
        simhash_classes(spark, corpus_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, (bits, component_id) in expected.items()
    )
