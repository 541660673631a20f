"""A binary linear-chain conditional random field (CRF).

A tag sequence's score is the sum of the feature weights of its positive tokens, plus a coupling
weight for each adjacent positive pair. With two tags, the transition matrix adds only this one
degree of freedom.

Sequences are processed in batches: their tokens are concatenated, and ``linked`` marks each token
that belongs to the same sequence as the previous token.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from flowslice.llm.fitting import minimize

# Scores are clipped to keep the odds within float64 range.
SCORE_LIMIT = 60.0
TOLERANCE = 1e-9

# Prior log-odds of a positive tag.
PRIOR_BIAS = -12.0


class Posterior(NamedTuple):
    """Per-token marginal, pairwise marginal with the previous token, and contribution to log Z."""

    tagged: np.ndarray
    both_tagged: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    scores: np.ndarray, linked: np.ndarray, coupling: float
) -> Posterior:
    odds = np.exp(_clip_scores(scores))
    pair_potential = np.exp(_clip_scores(coupling))
    forward = odds * _compute_messages(odds, linked, pair_potential)
    backward = _compute_messages(odds[::-1], np.roll(linked, -1)[::-1], pair_potential)[
        ::-1
    ]
    tagged = _odds_to_probability(forward * backward)
    both_tagged = (
        linked * tagged * _odds_to_probability(np.roll(forward, 1) * pair_potential)
    )
    return Posterior(tagged, both_tagged, np.log1p(forward))


@dataclass(frozen=True)
class ChainTagger:
    """A CRF tagger. ``weights`` has one entry per known feature and a final 0 for unknown ones."""

    known_features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        linked: np.ndarray,
        tags: np.ndarray,
        sample_weight: np.ndarray,
        penalty: float = 0.1,
    ) -> ChainTagger:
        """Maximize the likelihood of ``tags``. Only features of positive tokens get a weight.

        ``features`` has one row of 64-bit keys per feature template and one column per token.
        ``sample_weight`` is the number of tokens each token represents, and must be constant
        within a sequence.
        """
        vocab = pd.Index(np.unique(features[:, tags]))
        feature_ids = np.stack([vocab.get_indexer(row) for row in features]) % (
            len(vocab) + 1
        )
        positive_pairs = linked & tags & np.roll(tags, 1)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = _clip_scores(
                params[0] + np.append(params[2:], 0)[feature_ids].sum(axis=0)
            )
            coupling = _clip_scores(params[1])
            posterior = forward_backward(scores, linked, coupling)
            losses = posterior.log_partition - scores * tags - coupling * positive_pairs
            score_grad = sample_weight * (posterior.tagged - tags)
            coupling_grad = np.sum(
                sample_weight * (posterior.both_tagged - positive_pairs)
            )
            feature_grad = sum(
                np.bincount(row, score_grad, len(vocab) + 1) for row in feature_ids
            )
            return (
                np.sum(sample_weight * losses),
                np.r_[score_grad.sum(), coupling_grad, feature_grad[:-1]],
            )

        fitted = minimize(
            objective, np.r_[PRIOR_BIAS, np.zeros(len(vocab) + 1)], penalty
        )
        return cls(vocab, np.append(fitted[2:], 0), *fitted[:2])

    def marginals(self, features: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of a positive tag, given its full sequence."""
        scores = sum(
            self.weights[self.known_features.get_indexer(row)] for row in features
        )
        return forward_backward(self.bias + scores, linked, self.coupling).tagged


def _clip_scores(scores: np.ndarray | float) -> np.ndarray:
    return np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT)


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def _compute_messages(
    odds: np.ndarray, linked: np.ndarray, pair_potential: float
) -> np.ndarray:
    """Compute each token's forward message: the odds multiplier from earlier tokens in its sequence.

    All positions are updated in parallel, then recomputed wherever their input changed. Influence
    decays geometrically, so this converges in a few vectorized steps instead of one per token.
    """

    def propagate(prev_odds: np.ndarray) -> np.ndarray:
        return (1 + prev_odds * pair_potential) / (1 + prev_odds)

    messages = np.where(linked, propagate(np.roll(odds, 1)), 1.0)
    has_next = np.roll(linked, -1)
    active_indices = np.flatnonzero(has_next & (np.abs(messages - 1) > TOLERANCE))
    while active_indices.size:
        updated = propagate(odds[active_indices] * messages[active_indices])
        next_indices = active_indices + 1
        is_changed = np.abs(updated / messages[next_indices] - 1) > TOLERANCE
        messages[next_indices] = updated
        active_indices = next_indices[is_changed & has_next[next_indices]]
    return messages
