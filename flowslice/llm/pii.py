"""Detect and redact PII using weak supervision, with no hand-labelled examples.

Email addresses, IP addresses, card numbers and international phone numbers are matched by strict
rules. For names, streets, birth dates and similar data, loose patterns generate candidates and the
labelers in `pii_rules` vote on them. Each labeler's accuracy is estimated from labeler agreement
across the corpus and used to convert votes into probabilistic labels. These train a span classifier
that also uses the words in and around a candidate, so it generalises to cases where every labeler
abstains.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, xxhash64

from flowslice.llm.fitting import log_loss, minimize, sigmoid
from flowslice.llm.pii_rules import (
    KINDS,
    LABELERS,
    Candidate,
    Span,
    find_candidates,
    find_strict_spans,
)
from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import make_text_udf
from flowslice.session import materialize_as_table

# Labeler accuracy is smoothed with PRIOR_VOTES pseudo-counts at PRIOR_ACCURACY and clipped to stay
# better than chance. PRIOR_SHARE is the probability that a candidate with no votes is PII.
PRIOR_VOTES = 50
PRIOR_ACCURACY = 0.85
ACCURACY_RANGE = (0.55, 0.99)
PRIOR_SHARE = 0.3

FEATURE_SLOTS = 1 << 16
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
EXAMPLE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression ``weights`` for hashed features, and labeler ``accuracies`` per kind."""

    weights: np.ndarray
    accuracies: dict[str, np.ndarray]

    def spans(self, text: str) -> list[Span]:
        """Return strict matches and accepted candidates, ordered by kind and start offset."""
        strict_spans = find_strict_spans(text)
        accepted = []
        for candidate in find_candidates(text, strict_spans):
            score = (
                _log_odds(PRIOR_SHARE)
                + self.weights[_featurize_candidate(candidate)["features"]].sum()
            )
            if score > 0:
                accepted.append(Span(*candidate[:3], float(sigmoid(score))))
        return strict_spans + sorted(
            accepted, key=lambda span: (KINDS.index(span.kind), span.start)
        )


def fit(documents: DataFrame, max_examples: int = 100_000) -> SpanClassifier:
    """Train a span classifier on deduplicated candidates from each document's full ``text``.

    Labeler accuracies are estimated from all candidates, but only the counts per vote pattern are
    collected to the driver. The classifier is fitted on at most ``max_examples`` candidates,
    sampled by hash. If there are no training candidates, it rejects every candidate.
    """
    example_type = (
        "array<struct<kind: string, votes: array<byte>, features: array<int>>>"
    )
    examples_col = make_text_udf(_extract_examples, example_type)(sanitize_text())
    examples = materialize_as_table(
        repartition_small_input(documents).select(inline(examples_col)).distinct()
    )
    vote_patterns = sorted(examples.groupBy("kind", "votes").count().collect())
    accuracies = {}
    for kind in {pattern.kind for pattern in vote_patterns}:
        _, votes, counts = zip(
            *(pattern for pattern in vote_patterns if pattern.kind == kind)
        )
        accuracies[kind] = estimate_accuracies(np.array(votes), np.array(counts))
    weights = np.zeros(FEATURE_SLOTS)
    if not vote_patterns:
        return SpanClassifier(weights, accuracies)

    sample = examples.orderBy(xxhash64("features")).limit(max_examples).toArrow()
    votes, features = (
        sample[name].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
        for name in ("votes", "features")
    )
    vote_weights = _log_odds(
        np.array([accuracies[kind] for kind in sample["kind"].to_pylist()])
    )
    soft_labels = sigmoid(_log_odds(PRIOR_SHARE) + (votes * vote_weights).sum(axis=1))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = log_loss(
            _log_odds(PRIOR_SHARE) + params[features].sum(axis=1), soft_labels
        )
        return loss, sum(
            np.bincount(indices, gradients, FEATURE_SLOTS) for indices in features.T
        )

    return SpanClassifier(minimize(objective, weights, penalty=0.1), accuracies)


def detect(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full ``text``, in `KINDS` order.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``probability``. Spans
    of different kinds may overlap. Null and empty texts have no spans, duplicate rows are
    preserved, and other columns are ignored.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(classifier.spans, texts.to_pylist()), pa.list_(SPAN_TYPE))

    span_type = (
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    spans_col = make_text_udf(detect_spans, span_type)(sanitize_text())
    return repartition_small_input(documents).select("doc_id", spans_col.alias("spans"))


def redact(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder, and
    ``n_chars``, if present, is recomputed for redacted rows. Rows without spans, including those
    with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            _redact_text(text, classifier.spans(text)) for text in texts.to_pylist()
        )
        return pa.array(redacted_texts, pa.string())

    redacted_col = make_text_udf(redact_batch, "string")(sanitize_text())
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in documents.columns:
        length = F.length(redacted_col).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return repartition_small_input(documents).withColumns(updates)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation over vote patterns and their counts.

    Labeler errors are assumed to be independent. The class prior is uniform here, so a vote on
    which all other labelers abstain gives no evidence about that labeler's accuracy.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    while True:
        posterior = sigmoid(votes @ _log_odds(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimates, *ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < 1e-5:
            return accuracies


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _featurize_candidate(candidate: Candidate) -> dict:
    votes = [labeler(candidate) for labeler in LABELERS]
    vote_features = [f"vote {index} {vote}" for index, vote in enumerate(votes)]
    shape = re.sub(r"\d", "0", re.sub(r"[^\W\d]+", "a", candidate.text))
    words = candidate.words
    lexical = [words[:1], words[-1:], candidate.before[-1:], candidate.after[:1]]
    kind_features = [
        *vote_features,
        shape,
        *(f"word {index} {word}" for index, word in enumerate(lexical)),
    ]
    feature_names = [
        *vote_features,
        *(f"{candidate.kind} {name}" for name in kind_features),
    ]
    features = [zlib.crc32(name.encode()) % FEATURE_SLOTS for name in feature_names]
    return {"kind": candidate.kind, "votes": votes, "features": features}


def _extract_examples(texts: pa.Array) -> pa.Array:
    candidates_per_text = (
        find_candidates(text, find_strict_spans(text)) for text in texts.to_pylist()
    )
    return pa.array(
        (
            list(map(_featurize_candidate, candidates))
            for candidates in candidates_per_text
        ),
        pa.list_(EXAMPLE_TYPE),
    )


def _redact_text(text: str, spans: list[Span]) -> str | None:
    """Return the redacted text, or None if there are no spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
