"""Test sketches and alignment against their definitions, and duplicate classes by brute force."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowslice.llm import near_duplicates, order_minhash
from flowslice.llm.near_duplicates import NearDuplicateDetector
from flowslice.llm.order_minhash import (
    OrderMinHash,
    label_occurrences,
    parity_bits,
    similarity,
)
from tests.llm.support import generate_words, table
from tests.support import assert_same_rows

SKETCHER = OrderMinHash()
sequences = st.lists(st.integers(1, 4), min_size=1, max_size=30)


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    kmers = [
        list(zip(*(words[shift:] for shift in range(min(len(words), 5)))))
        for words in tokenized
    ]
    kmer_sets = list(map(set, kmers))
    classes = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        is_duplicate = (texts[a] or "") == (texts[b] or "")
        if (
            not is_duplicate
            and b not in classes[a]
            and 3 * len(kmer_sets[a] & kmer_sets[b]) > len(kmer_sets[a])
        ):
            is_duplicate = 9 * lcs_length(kmers[a], kmers[b]) >= 4 * (
                len(kmers[a]) + len(kmers[b])
            )
        if is_duplicate:
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    return [
        (doc_id, min(members), len(members)) for doc_id, members in enumerate(classes)
    ]


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    words = words.copy()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return words


def make_edge_case_texts() -> list[str | None]:
    """Build near-threshold variants of an omitted text, a transitive chain and shared boilerplate."""
    rng = random.Random(5)
    variants = [
        apply_random_edits(generate_words(1, 70), rng, rng.randint(1, 3))
        for _ in range(60)
    ]
    chain = [generate_words(2, 200)[start : start + 60] for start in range(0, 100, 4)]
    boilerplate = [
        generate_words(3, 60) + generate_words(100 + seed, seed)
        for seed in range(1, 30)
    ]
    reordered = [
        generate_words(4, 80),
        generate_words(4, 80)[40:] + generate_words(4, 80)[:40],
    ]
    repeating = [["la", "di"] * count for count in (20, 22, 40)]
    short = ["one two", "One, TWO!", "one two three", "?!", "?!", "...", "", None]
    texts = [
        *map(" ".join, variants + chain + boilerplate + reordered + repeating),
        *short,
    ]
    return texts + texts[:3] * 20


def band_keys(words: list[str]) -> np.ndarray:
    return SKETCHER.band_keys(label_occurrences(SKETCHER.kmers([" ".join(words)])[0]))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(sequences, sequences, st.sampled_from([0.2, 0.5, 0.8, 1.0]))
def test_banded_alignment_matches_full_lcs(left, right, threshold):
    matches = lcs_length(left, right)
    exact = matches / (len(left) + len(right) - matches)
    kmers = [order_minhash.mix64(np.array(side, np.uint64)) for side in (left, right)]
    with patch.object(order_minhash, "ROWS_PER_STEP", 4):
        assert similarity(*kmers, threshold) == (exact if exact >= threshold else 0)
    parity_diff = np.bitwise_xor(
        *(parity_bits(label_occurrences(side)) for side in kmers)
    )
    assert (
        np.unpackbits(parity_diff.view(np.uint8)).sum()
        <= len(left) + len(right) - 2 * matches
    )


def test_pairs_at_threshold_share_an_lsh_band():
    def has_band_collision(seed: int) -> bool:
        words = generate_words(seed, 184)
        edited = ["x" if i % 40 == 30 else word for i, word in enumerate(words)]
        assert (
            similarity(*SKETCHER.kmers([" ".join(words), " ".join(edited)]), 0.8) == 0.8
        )
        return (band_keys(words) == band_keys(edited)).any()

    assert sum(map(has_band_collision, range(300))) >= 297


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [generate_words(seed, 200) for seed in range(10)]
    assert (
        band_keys(sum(passages, [])) == band_keys(sum(passages[::-1], []))
    ).sum() <= 1
    assert (band_keys(passages[0] * 2) == band_keys(passages[0] * 20)).sum() <= 1


@pytest.mark.parametrize("as_if_large", [False, True], ids=["small", "as if large"])
def test_duplicate_classes_match_brute_force(spark, request, monkeypatch, as_if_large):
    if as_if_large:
        request.getfixturevalue("nothing_broadcast")
        monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 60)
        monkeypatch.setattr(near_duplicates, "NODES_PER_TILE_SIDE", 5)
    texts = make_edge_case_texts()
    actual = NearDuplicateDetector().classes(table(spark, enumerate(texts)))
    assert_same_rows(actual, brute_force_classes(texts))


@pytest.mark.parametrize("as_if_large", [False, True], ids=["small", "as if large"])
def test_deduplication_keeps_one_row_per_class(spark, request, as_if_large):
    if as_if_large:
        request.getfixturevalue("nothing_broadcast")
    long_text = " ".join(generate_words(1, 150_000))
    expected = [
        (1, long_text),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
        (8, "an id"),
        (6, None),
    ]
    duplicates = [
        (2, f"{long_text} more"),
        (3, "twice"),
        (None, "no id"),
        (None, "An id!"),
        (7, ""),
    ]
    documents = table(spark, duplicates + expected)
    deduplicated = NearDuplicateDetector().drop(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated, table(spark, expected))
