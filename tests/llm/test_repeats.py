"""Tests for byte-level substring deduplication against a brute-force reference."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.burrows_wheeler import compute_lcp_array, sort_suffixes
from skyledger.llm.queries import repeated_passages
from skyledger.llm.repeats import remove_repeats
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_values


def brute_force_remove_repeats(texts, length):
    """Yield the retained bytes and the number of removed spans for each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(content[i : i + length]) for i in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for content, doc_hashes in zip(contents, window_hashes):
        removed = np.zeros(len(content), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removed[start : start + length] = True
        yield np.frombuffer(content, np.uint8)[~removed].tobytes(), int(
            (np.diff(removed.astype(int), prepend=0) == 1).sum()
        )


def assert_equals_brute_force(spark, texts, length, **options):
    rows = sorted(
        collect_rows(remove_repeats(documents(spark, texts), length, **options)),
        key=lambda row: row["doc_id"],
    )
    assert [(row["kept_bytes"], len(row["repeated_spans"])) for row in rows] == list(
        brute_force_remove_repeats(texts, length)
    )


@pytest.mark.parametrize("threshold", [1, 5, 9, 70])
def test_lcp_array_matches_common_prefix_lengths_up_to_threshold(threshold):
    rng = random.Random(threshold)
    for _ in range(60):
        chunks = [
            bytes(rng.choices([0, 1, 255], k=rng.randint(1, 30)))
            for _ in range(rng.randint(1, 3))
        ]
        cyclic_text = b"".join(rng.choices(chunks, k=rng.randint(1, 12)))
        text = np.frombuffer(cyclic_text, np.uint8)
        suffixes = sort_suffixes(text, threshold)
        prefixes = [
            (cyclic_text * (threshold + 1))[start : start + threshold]
            for start in suffixes
        ]
        assert prefixes == sorted(prefixes)
        expected = [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        ]
        assert compute_lcp_array(text[suffixes - 1], threshold).tolist() == expected


def test_handles_boundaries_overlaps_and_split_multibyte_characters(spark):
    shared = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    repeated = generate_text(3, 100)
    full_text = generate_text(4, 200)[:600]
    texts = [
        f"1{shared}2",
        f"3{shared}4",
        f"5{too_short}6",
        f"7{too_short}8",
        f"{repeated}|{repeated}",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        full_text,
        full_text[:300],
        full_text[300:],
        f"{generate_text(5, 90)}é",
        f"{generate_text(5, 90)}è",
        "\0\1" * 300,
        None,
        "",
    ]
    assert_equals_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [1, 12])
def test_short_repeats_in_a_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(60))) for _ in range(20)]
    assert_equals_brute_force(spark, [*texts, "q"], length)


def test_splits_skewed_anchors_without_missing_repeats(crowded_spark):
    passage = generate_text(0, 70)
    line = generate_text(1, 48)
    texts = [
        f"{generate_text(n, 40, 'de')} {passage if n % 2 else line} {generate_text(n + 99, 40, 'de')}"
        for n in range(40)
    ]
    assert_equals_brute_force(crowded_spark, texts, 400, block_segments=3)


def test_very_long_and_periodic_texts(spark):
    long_text = generate_text(1, 40_000)
    assert_equals_brute_force(
        spark,
        [long_text, long_text[32_500:33_300], long_text[-450:], "ab" * 50_000 + "c"],
        400,
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, generate_text(1, 90)),
        (None, generate_text(1, 90)),
        (1, f"{generate_text(2, 90)}é"),
        (1, f"{generate_text(2, 90)}è"),
    ]
    result = remove_repeats(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    assert_conflicting_columns_preserved(result)
    assert collect_values(result, "kept_text") == ["", "", "\ufffd", "\ufffd"]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    input_rows = read_table_rows(corpus_dir, "documents")
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (kept_bytes, n_spans) in zip(
            input_rows,
            brute_force_remove_repeats([row["text"] for row in input_rows], 400),
        )
    ]
    result = repeated_passages(spark, corpus_dir)
    assert collect_values(
        result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == sorted(expected)
