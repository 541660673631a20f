"""Test the CRF against brute-force enumeration, and toxicity on held-out and synthetic data."""

import itertools
import tracemalloc
import zlib

import numpy as np
import pytest

from flowslice.llm import queries, toxicity
from flowslice.llm.crf import ChainTagger, forward_backward
from tests.llm.support import generate_words, read_rows, table
from tests.support import assert_same_rows, collect_rows

# A made-up insult.
TOXIC_PHRASE = "grumpfel snarx"
LABEL_SCHEMA = "doc_id long, toxic int, passages array<struct<start: long, end: long>>"


def make_toxic_text(seed: int, num_words: int = 40) -> tuple[str, int, int]:
    prefix = " ".join(generate_words(seed, num_words // 2)) + " 😀 "
    text = f"{prefix}{TOXIC_PHRASE}, {' '.join(generate_words(seed + 5000, num_words // 2))}"
    return text, len(prefix), len(prefix) + len(TOXIC_PHRASE)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 7.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(1).normal(-2, 3, 10)
    linked = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=10)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * linked
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    posterior = forward_backward(scores, linked, coupling)
    assert posterior.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.both_tagged == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_crf_tags_ambiguous_token_from_context():
    cue, ambiguous, neutral = 1, 2, 3
    words = np.array(
        [[neutral, cue, ambiguous, neutral, neutral, ambiguous] * 50], np.uint64
    )
    tags = np.array([0, 1, 1, 0, 0, 0] * 50, bool)
    linked = np.arange(len(tags)) > 0
    tagger = ChainTagger.fit(words, linked, tags, np.ones(len(tags)))
    assert list(tagger.marginals(words, linked) > 0.5) == list(tags)


def test_cues_require_support_from_multiple_documents():
    topic_text = " ".join(f"xyl{word}" for word in generate_words(900, 60))
    toxic = [make_toxic_text(seed)[0] for seed in range(5)] + [topic_text, "xylophone"]
    clean = [" ".join(generate_words(seed, 40)) for seed in range(100, 118)] + ["xylem"]
    tokens = toxicity.Tokens.of(toxic + clean * 2)
    is_toxic = np.arange(tokens.n_texts) < len(toxic)
    cue_counts = tokens.per_text(toxicity.find_cues(tokens, is_toxic, ~is_toxic))
    assert (
        list(cue_counts[is_toxic]) == [2] * 5 + [0, 0]
        and not cue_counts[~is_toxic].any()
    )


def test_held_out_precision_and_recall(spark, large_data):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_data, "labels")}
    actual = collect_rows(queries.toxicity_scores(spark, large_data))
    assert len(actual) == len(read_rows(large_data, "documents"))
    for doc_id, held_out, score, predicted, _ in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    outcomes = [
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.85 * (tp + fn) and tp >= 0.95 * (tp + fp)


@pytest.mark.parametrize(
    "spans", [None, "passages"], ids=["document labels", "span labels"]
)
def test_span_offsets_and_edge_case_rows(spark, spans):
    toxic = {seed: make_toxic_text(seed) for seed in range(30)}
    documents = [(seed, text) for seed, (text, *_) in toxic.items()] * 2
    documents += [(seed, " ".join(generate_words(seed, 40))) for seed in range(30, 150)]
    documents += [(150, None), (151, ""), (None, TOXIC_PHRASE)]
    labels = [(seed, 1, [tuple(span)]) for seed, (_, *span) in toxic.items()]
    labels += [(seed, 0, None) for seed in range(29, 152)] + [
        (None, 0, []),
        (31, None, []),
    ]
    model = toxicity.fit(
        table(spark, documents), table(spark, labels, LABEL_SCHEMA), spans
    )

    (text, *span), (long_text, *long_text_span) = make_toxic_text(777), make_toxic_text(
        778, 300_000
    )
    clean = [(2, " ".join(generate_words(779, 40))), (3, None), (None, ""), (5, "?!")]
    unseen_df = table(spark, [(1, text.upper()), (1, text.upper()), *clean])
    scored = toxicity.score(
        unseen_df.union(table(spark, [(6, long_text)])), model
    ).collect()
    offsets = [
        (row.doc_id, *(predicted_span[:2] for predicted_span in row.spans))
        for row in scored
    ]
    expected = [(1, tuple(span))] * 2 + [
        (6, tuple(long_text_span)),
        *((doc_id,) for doc_id, _ in clean),
    ]
    assert_same_rows(offsets, expected)
    assert_same_rows(toxicity.drop_toxic(unseen_df, model), table(spark, clean))


def test_model_without_labels_drops_no_documents(spark):
    documents = table(spark, [(1, TOXIC_PHRASE), (2, "word " * 200_000)])
    model = toxicity.fit(documents, table(spark, [], LABEL_SCHEMA))
    assert toxicity.drop_toxic(documents, model).count() == 2
    assert toxicity.score(table(spark, []), model).isEmpty()


def test_fit_does_not_collect_texts_to_driver(spark):
    documents = table(
        spark, [(seed, make_toxic_text(seed, 5000)[0]) for seed in range(40)]
    )
    labels = table(spark, [(seed, seed % 2, None) for seed in range(40)], LABEL_SCHEMA)
    tracemalloc.start()
    try:
        toxicity.fit(documents, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
