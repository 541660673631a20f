"""Score documents for toxicity and locate the toxic spans.

A conditional random field (CRF) tags toxic words. The sum of its marginals is the expected number
of toxic words in a document, and a logistic regression on that number and the document's length
gives the score. Training runs on one executor over a bounded sample; scoring is row-wise and needs
no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from flowslice.llm.crf import ChainTagger
from flowslice.llm.fitting import log_loss, minimize, sigmoid
from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import (
    to_list_array,
    slice_by_size,
    to_struct_array,
    make_text_udf,
)
from flowslice.llm.words import TokenizedTexts, rolling_hashes
from flowslice.session import materialize_as_table, distribute_package

THRESHOLD = 0.5
PREFIX_SIZES = (7, 5, 3)
SUFFIX_SIZE = 4

# Thresholds for a feature to be a toxicity cue: the minimum log-likelihood ratio against chance
# (natural log), and the minimum ratio of its frequency in toxic documents to that in clean ones.
CUE_EVIDENCE = 7.0
CUE_RATIO = 8.0
# Words in the same text are not independent evidence, so cap how many count towards a prefix.
MAX_OCCURRENCES_PER_TEXT = 5

# Training skips a document as a near-duplicate if its fraction of new word 4-grams is below this.
MIN_NOVELTY = 0.4

# The CRF is trained on every segment with a toxic word and on about CLEAN_SEGMENTS others.
SEGMENT_WORDS = 8
CLEAN_SEGMENTS = 10_000

# Calibration weights before training: about two toxic words make a short document toxic.
CALIBRATION_PRIOR = np.array([-1.0, 3.0, -1.0])

RESULT_TYPE = (
    "struct<score: double, toxic_words: double, "
    "spans: array<struct<start: long, end: long, probability: double>>>"
)


@dataclass(frozen=True)
class Tokens:
    """Tokens of ``n_texts`` texts, each with its text index (``row``), offsets and ``features``."""

    n_texts: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        chunks = []
        for rows in slice_by_size([len(text) for text in texts]):
            words = TokenizedTexts(texts[rows])
            keys = [words.hashes(), *map(words.prefix_hashes, PREFIX_SIZES)]
            keys.append(words.suffix_hashes(SUFFIX_SIZE))
            features = np.stack(
                [key + np.uint64(template) for template, key in enumerate(keys)]
            )
            positions = np.array([words.row + rows.start, *words.spans()], np.int32)
            chunks.append((*positions, features))
        return cls(
            len(texts), *(np.concatenate(field, axis=-1) for field in zip(*chunks))
        )

    @property
    def linked(self) -> np.ndarray:
        return np.diff(self.row, prepend=-1) == 0

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each text's tokens, or count the tokens if ``values`` is None."""
        return np.bincount(self.row, values, self.n_texts).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    tagger: ChainTagger
    curve: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts.to_pylist())
        marginals = self.tagger.marginals(tokens.features, tokens.linked)
        toxic_words = tokens.per_text(marginals)
        score = sigmoid(
            _calibration_features(toxic_words, tokens.per_text()) @ self.curve
        )
        return to_struct_array(
            score=score,
            toxic_words=toxic_words,
            spans=_extract_spans(tokens, marginals),
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    max_documents: int = 2000,
    max_chars: int = 4_000_000,
) -> ToxicityModel:
    """Train a model on the ``documents`` that have a ``toxic`` value of 0 or 1 in ``labels``.

    ``spans_column`` optionally names a ``labels`` column with the ``start`` and ``end`` of toxic
    spans. Without it, words in toxic documents are tagged toxic if they have a cue (`find_cues`).

    Each class contributes at most ``max_documents`` texts and ``max_chars`` characters, sampled by
    a hash of the id. Null labels and ids are ignored, and conflicting labels resolve to toxic. A
    model trained without any toxic words rejects no documents.
    """
    sample = _sample_labelled_documents(
        documents, labels, spans_column, max_documents, max_chars
    )
    if sample.isEmpty():
        return _train(sample.toArrow(), spans_column)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _train(pa.Table.from_batches(batches).sort_by("lot"), spans_column)
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    # Train on an executor: the intermediate arrays are many times the size of the texts, and the
    # driver only needs the model.
    distribute_package(documents.sparkSession)
    (result,) = sample.coalesce(1).mapInArrow(train_partition, "model binary").collect()
    return pickle.loads(result.model)


def _train(sample: pa.Table, spans_column: str | None) -> ToxicityModel:
    tokens = Tokens.of(sample["text"].to_pylist())
    is_toxic = sample["toxic"].to_numpy() == 1
    if spans_column:
        is_usable, tags = np.ones(len(is_toxic), bool), _spans_to_tags(
            tokens, sample["marked"].to_pylist()
        )
    else:
        is_usable = _is_novel(tokens, is_toxic)
        tags = is_toxic[tokens.row] & find_cues(
            tokens, is_toxic & is_usable, ~is_toxic & is_usable
        )
    tagger = _fit_tagger(tokens, tags, is_usable)
    if not tags.any():
        return ToxicityModel(tagger, CALIBRATION_PRIOR)
    marginals = _batched_marginals(tagger, tokens)
    features = _calibration_features(tokens.per_text(marginals), tokens.per_text())[
        is_usable
    ]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradients = log_loss(features @ weights, is_toxic[is_usable])
        return loss, logit_gradients @ features

    return ToxicityModel(tagger, minimize(objective, CALIBRATION_PRIOR, penalty=1.0))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the expected number of ``toxic_words`` and ``spans`` per row.

    A span covers consecutive words that are more likely toxic than not, in code points with an
    exclusive end. Null and empty texts have no words, so they get no spans and a low score.
    Duplicate rows produce duplicate results, and other columns are ignored.
    """
    scored = repartition_small_input(documents).select(
        "doc_id", _assessment_column(model).alias("result")
    )
    return scored.select("doc_id", "result.*")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose `score` is below `THRESHOLD`, keeping all columns."""
    return documents.where(_assessment_column(model)["score"] < THRESHOLD)


def find_cues(tokens: Tokens, is_toxic: np.ndarray, is_clean: np.ndarray) -> np.ndarray:
    """Flag each word that is associated with toxic texts, either itself or through a prefix.

    Under the null hypothesis, the fraction of a feature's occurrences in toxic texts equals the
    fraction of all words in those texts. A likelihood-ratio test compares this base rate with the
    observed rate. A prefix must also be overrepresented after excluding words that already have a
    cue; otherwise one insult would flag every word with the same prefix.
    """
    word_ids = pd.factorize(tokens.features[0])[0]
    is_first_occurrence = ~pd.Index(word_ids << 32 | tokens.row).duplicated()
    in_toxic, in_clean = (
        is_first_occurrence & mask[tokens.row] for mask in (is_toxic, is_clean)
    )
    base_rate = (in_toxic.sum() + 1) / (in_toxic.sum() + in_clean.sum() + 2)
    has_cue = np.zeros(len(word_ids), bool)
    for keys in tokens.features[: 1 + len(PREFIX_SIZES)]:
        feature_ids = pd.factorize(keys)[0]
        n_toxic, n_clean, n_toxic_no_cue, n_clean_no_cue = (
            _count_features(feature_ids, tokens.row, mask, MAX_OCCURRENCES_PER_TEXT)
            + 1e-9
            for mask in (in_toxic, in_clean, in_toxic & ~has_cue, in_clean & ~has_cue)
        )
        in_multiple_texts = (
            _count_features(feature_ids, tokens.row, in_toxic, per_text=1) > 1
        )
        rate = n_toxic / (n_toxic + n_clean)
        llr = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        is_overrepresented = (
            n_toxic_no_cue / base_rate >= CUE_RATIO * n_clean_no_cue / (1 - base_rate)
        )
        has_cue |= (in_multiple_texts & is_overrepresented & (llr >= CUE_EVIDENCE))[
            feature_ids
        ]
    return has_cue


def _count_features(
    feature_ids: np.ndarray, row_ids: np.ndarray, mask: np.ndarray, per_text: int
) -> np.ndarray:
    """Count each feature over the tokens selected by ``mask``, capped at ``per_text`` per text."""
    pairs, counts = np.unique(
        feature_ids[mask] << 32 | row_ids[mask], return_counts=True
    )
    return np.bincount(
        pairs >> 32, np.minimum(counts, per_text), feature_ids.max(initial=0) + 1
    )


def _assessment_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.assess, RESULT_TYPE)(sanitize_text())


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    spans_column: str | None,
    max_documents: int,
    max_chars: int,
) -> DataFrame:
    span_fields = [col(spans_column).alias("marked")] if spans_column else []
    deduplicated_labels = (
        labels.select(
            "doc_id", struct(col("toxic").cast("int").alias("toxic"), *span_fields)
        )
        .toDF("doc_id", "label")
        .where("doc_id IS NOT NULL AND label.toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .select("doc_id", "label.*", xxhash64("doc_id").alias("lot"))
    )
    clean, toxic = (
        deduplicated_labels.where(col("toxic") == value)
        .orderBy("lot")
        .limit(max_documents)
        for value in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    candidates = materialize_as_table(texts.withColumn("text", sanitize_text()))
    max_lengths = candidates.groupBy("lot", "toxic").agg(F.max(F.length("text")))
    remaining_chars = [max_chars, max_chars]
    sample_keys = []
    for sample_key, label, length in sorted(max_lengths.collect()):
        if length <= remaining_chars[label]:
            remaining_chars[label] -= length
            sample_keys.append(sample_key)
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sample_keys, pa.int64())})
    )
    return materialize_as_table(
        candidates.join(broadcast(keys_df), "lot").dropDuplicates(["lot"])
    )


def _spans_to_tags(
    tokens: Tokens, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    tags = np.zeros(len(tokens.row), bool)
    for row, spans in enumerate(spans_by_text):
        token_slice = slice(*np.searchsorted(tokens.row, np.int32([row, row + 1])))
        for span in spans or []:
            tags[token_slice] |= (tokens.start[token_slice] < span["end"]) & (
                tokens.end[token_slice] > span["start"]
            )
    return tags


def _is_novel(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Flag the texts that are not near-duplicates.

    Duplicates of one toxic text would make all of its rare words look like cues.
    """
    ngrams = rolling_hashes(tokens.features[0], 4)
    is_duplicate = np.zeros(len(tokens.row), bool)
    is_duplicate[: len(ngrams)] = pd.Index(
        ngrams + is_toxic[tokens.row[: len(ngrams)]]
    ).duplicated()
    return tokens.per_text(~is_duplicate) >= MIN_NOVELTY * tokens.per_text()


def _fit_tagger(tokens: Tokens, tags: np.ndarray, is_usable: np.ndarray) -> ChainTagger:
    segment_ids = np.arange(len(tags)) // SEGMENT_WORDS
    stride = len(tags) // (SEGMENT_WORDS * CLEAN_SEGMENTS) + 1
    has_tag = np.bincount(segment_ids, tags)[segment_ids] > 0
    weights = (
        np.where(has_tag, 1, stride * (segment_ids % stride == 0))
        * is_usable[tokens.row]
    )
    linked = tokens.linked & (weights == np.roll(weights, 1))
    sampled = np.flatnonzero(weights)
    return ChainTagger.fit(
        tokens.features[:, sampled], linked[sampled], tags[sampled], weights[sampled]
    )


def _batched_marginals(tagger: ChainTagger, tokens: Tokens) -> np.ndarray:
    """Compute marginals in batches of whole texts to keep the intermediate arrays small."""
    features, linked = tokens.features, tokens.linked
    row_slices = slice_by_size(tokens.per_text().astype(int))
    token_slices = (
        slice(*np.searchsorted(tokens.row, [rows.start, rows.stop]))
        for rows in row_slices
    )
    return np.concatenate(
        [tagger.marginals(features[:, idx], linked[idx]) for idx in token_slices]
    )


def _calibration_features(toxic_words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_words)), np.log(toxic_words + 0.25), np.log1p(n_words / 100)]
    )


def _extract_spans(tokens: Tokens, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= THRESHOLD)
    continues_span = tokens.linked[toxic_indices] & (
        np.diff(toxic_indices, prepend=-2) == 1
    )
    first = toxic_indices[~continues_span]
    last = toxic_indices[~np.roll(continues_span, -1)]
    spans = to_struct_array(
        start=tokens.start[first].astype(np.int64),
        end=tokens.end[last].astype(np.int64),
        probability=np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(~continues_span)
        ),
    )
    return to_list_array(
        np.searchsorted(tokens.row[first], np.arange(tokens.n_texts + 1)), spans
    )
