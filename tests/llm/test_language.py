"""Test language identification on held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from flowslice.llm import language, queries
from tests.llm.support import read_rows, table
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang_id: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language with its own twelve-letter alphabet."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 12 * lang_id + i) for i in range(12)]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def test_held_out_accuracy(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")}
    predictions = collect_rows(queries.document_languages(spark, medium_data))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    for doc_id, held_out, _, score in predictions:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
    assert np.mean([labels[row[0]] == row[2] for row in predictions if row[1]]) >= 0.98


def test_handles_more_than_eight_languages_and_edge_case_rows(spark):
    rows = [
        (lang_id, generate_text(lang_id, 0, 50), f"l{lang_id}") for lang_id in range(20)
    ]
    rows += [
        (20, "twin", "tie-b"),
        (20, "twin", "tie-a"),
        (21, None, "mute"),
        (22, "twin", None),
    ]
    filters = language.fit(table(spark, rows, SCHEMA))
    cases = [(generate_text(lang_id, 1, 3), f"l{lang_id}") for lang_id in range(20)] * 2
    cases += [(text, "und") for text in (None, "", "12 ?! 😀 ́")]
    cases += [
        ("TWIN", "tie-a"),
        (generate_text(3, 2, 1000) + generate_text(17, 2, 100_000), "l17"),
    ]
    predictions = language.identify(
        table(spark, enumerate(text for text, _ in cases)), filters
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), enumerate(lang for _, lang in cases)
    )


def test_hit_counts_are_corrected_for_false_positives(spark):
    rows = [
        (1, generate_text(0, 0, 1000), "crowded"),
        (2, generate_text(1, 0, 20), "sparse"),
    ]
    filters = language.fit(table(spark, rows, SCHEMA), slot_bits=13)
    assert filters.false_positive_rates[0] > 0.6
    text = generate_text(1, 1, 300)
    train_ngrams = np.concatenate(
        [ngrams for ngrams, _ in language.hash_ngrams([rows[1][1]])]
    )
    true_hits = sum(
        np.isin(ngrams, train_ngrams).sum()
        for ngrams, _ in language.hash_ngrams([text])
    )
    [(saturated_hits, sparse_hits)] = filters.corrected_hits([text])
    assert (
        sparse_hits == pytest.approx(true_hits, rel=0.02)
        and saturated_hits < sparse_hits
    )


def test_ngrams_do_not_depend_on_neighbouring_texts():
    texts = ["a", "", "bc d", "efghij"]
    unbatched = zip(*(language.hash_ngrams([text]) for text in texts))
    for (ngrams, counts), per_text in zip(language.hash_ngrams(texts), unbatched):
        assert list(ngrams) == [
            ngram for text_ngrams, _ in per_text for ngram in text_ngrams
        ]
        assert list(counts) == [len(text_ngrams) for text_ngrams, _ in per_text]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = table(spark, [], SCHEMA)
    filters = language.fit(empty_df)
    predictions = language.identify(table(spark, [(None, "text")]), filters)
    assert_same_rows(predictions, [(None, "und", 0.0)])
    assert language.identify(empty_df, filters).isEmpty()
