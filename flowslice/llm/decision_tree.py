"""A classification tree (CART with Gini impurity) that tasks can apply without a JVM."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Leaf:
    label: bool

    def predict(self, samples: np.ndarray) -> np.ndarray:
        return np.full(len(samples), self.label)


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    below: Tree
    above: Tree

    def predict(self, samples: np.ndarray) -> np.ndarray:
        is_below = samples[:, self.feature] <= self.threshold
        labels = np.empty(len(samples), bool)
        labels[is_below] = self.below.predict(samples[is_below])
        labels[~is_below] = self.above.predict(samples[~is_below])
        return labels


Tree = Leaf | Split


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 8,
    leaf_cost: float = 0.001,
) -> Tree:
    """Fit a tree using greedy splits and cost-complexity pruning.

    Each extra leaf must reduce the training error rate by more than ``leaf_cost``. Ties between
    splits go to the lowest feature index. Tied or empty leaves predict True.
    """

    def build_subtree(
        samples: np.ndarray, labels: np.ndarray, depth: int
    ) -> tuple[Tree, float]:
        label = bool(2 * labels.sum() >= len(labels))
        errors = np.count_nonzero(labels != label)
        if depth < max_depth and errors > leaf_penalty:
            splits = [_find_best_split(values, labels) for values in samples.T]
            feature = int(np.argmin([impurity for impurity, _ in splits]))
            threshold = splits[feature][1]
            is_below = samples[:, feature] <= threshold
            below, below_cost = build_subtree(
                samples[is_below], labels[is_below], depth + 1
            )
            above, above_cost = build_subtree(
                samples[~is_below], labels[~is_below], depth + 1
            )
            if below_cost + above_cost < errors + leaf_penalty:
                return Split(feature, threshold, below, above), below_cost + above_cost
        return Leaf(label), errors + leaf_penalty

    leaf_penalty = leaf_cost * len(labels)
    return build_subtree(samples, labels, 0)[0]


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the minimum weighted Gini impurity for a feature and the corresponding threshold."""
    order = np.argsort(values, kind="stable")
    values, n_below = values[order], np.arange(1, len(values))
    true_below = np.cumsum(labels[order])[:-1]
    n_above = len(values) - n_below
    true_above = labels.sum() - true_below
    impurity = true_below * (1 - true_below / n_below) + true_above * (
        1 - true_above / n_above
    )
    impurity[np.diff(values) == 0] = np.inf
    best_index = impurity.argmin()
    return impurity[best_index], float(values[best_index : best_index + 2].mean())
