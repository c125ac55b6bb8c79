"""Fit a cumulative-link (proportional odds) model to sparse rows.

All grades share one weight per feature: P(grade > k) = sigmoid(score - threshold k).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A row-major sparse matrix. ``sizes`` holds each row's entry count, which is at least one."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        row_offsets = np.cumsum(self.sizes) - self.sizes
        return np.add.reduceat(weights[self.features] * self.values, row_offsets)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_ordinal(
    rows: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood with a ridge ``penalty``.

    ``labels`` are zero-based class indices. There must be at least two classes, and every class
    must occur. Gaps between thresholds are fitted in log space to keep the thresholds ordered.
    """
    active_features, features = np.unique(rows.features, return_inverse=True)
    rows = rows._replace(features=features)
    n_thresholds = labels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_thresholds:], np.cumsum(
            np.append(params[0], np.exp(params[1:n_thresholds]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = rows.scores(weights)
        lower_logit = edges[labels] - scores
        upper_logit = scores - edges[labels + 1]
        # P(label) = sigmoid(-lower_logit) * sigmoid(-upper_logit) * (1 - exp(-width)).
        width_factor = -np.expm1(-np.diff(edges))[labels]
        loss = np.sum(
            np.logaddexp(0, lower_logit)
            + np.logaddexp(0, upper_logit)
            - np.log(width_factor)
        )
        p_below = sigmoid(lower_logit)
        p_above = sigmoid(upper_logit)
        width_term = 1 / width_factor - 1
        entry_grad = np.repeat(p_above - p_below, rows.sizes) * rows.values
        edge_grad = np.bincount(labels, p_below + width_term, n_thresholds + 2)
        edge_grad -= np.bincount(labels + 1, p_above + width_term)
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.append(
            gap_grad, np.bincount(rows.features, entry_grad) + penalty * weights
        )
        return loss + penalty * weights @ weights / 2, gradient

    active_weights, thresholds = unpack_params(
        _minimise_lbfgs(objective, np.zeros(n_thresholds + len(active_features)))
    )
    weights = np.zeros(n_features)
    weights[active_features] = active_weights
    return weights, thresholds


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
