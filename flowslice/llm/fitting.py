"""Numerical optimization for small models trained on bounded samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

MAX_ITERATIONS = 80
LBFGS_HISTORY_SIZE = 10


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def log_loss(scores: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the logistic loss for targets in [0, 1] and its gradient with respect to the scores."""
    return np.sum(np.logaddexp(0, scores) - targets * scores), sigmoid(scores) - targets


def minimize(objective: Objective, prior: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize a convex loss plus the L2 regularizer ``penalty / 2 * ||params - prior||^2``.

    ``objective`` returns the loss and its gradient. Uses L-BFGS with backtracking line search.
    """

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params)
        delta = params - prior
        return loss + penalty / 2 * np.sum(delta**2), gradient + penalty * delta

    params, history = prior.astype(float), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = regularized_loss(params)
    for _ in range(MAX_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        if -(step @ gradient) <= 1e-6 * max(loss, 1):
            break
        while (trial := regularized_loss(params + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
