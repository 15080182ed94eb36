"""Sparse logistic regression with non-negative weights, fitted on a bounded in-memory sample.

MLlib supports either an L1 penalty or bounds on the weights, but not both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 0.01
_INITIAL_CANDIDATES = 8


@dataclass(frozen=True)
class SparseMatrix:
    """A ``height`` by ``width`` sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            np.append(self.rows, np.arange(self.height)),
            np.append(self.columns, np.full(self.height, self.width, np.int32)),
            np.append(self.values, values),
            self.height,
            self.width + 1,
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Predict each row's probability. ``weights`` holds the bias, then one weight per column."""
        products = self.values * weights[1:][self.columns]
        return _sigmoid(weights[0] + np.bincount(self.rows, products, self.height))

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix of an intercept column and ``columns``, which must be sorted."""
        matrix = np.zeros((self.height, 1 + len(columns)))
        is_selected = np.isin(self.columns, columns)
        column_indices = 1 + np.searchsorted(columns, self.columns[is_selected])
        matrix[:, 0], matrix[self.rows[is_selected], column_indices] = (
            1,
            self.values[is_selected],
        )
        return matrix


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    row_mask: np.ndarray,
    column_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the bias and weights that minimize log loss plus ``penalty`` times the sum of weights.

    Only the rows and columns selected by the masks are used. The columns that most violate the
    optimality conditions are added to an active set and the model is refitted on it, until no
    remaining column would improve the objective.
    """
    weights = np.zeros(1 + features.width)
    if len(np.unique(labels[row_mask])) < 2:
        weights[0] = np.inf if labels[row_mask].any() else -np.inf
        return weights
    active_set = np.empty(0, int)
    while True:
        indices = np.append(0, 1 + active_set)
        matrix = features.dense(active_set)[row_mask]
        weights[indices] = _run_projected_newton(
            matrix, labels[row_mask], weights[indices], penalty
        )
        residuals = (labels - features.probabilities(weights)) * row_mask
        gains = np.bincount(
            features.columns, features.values * residuals[features.rows], features.width
        )
        gains = np.where(column_mask & (weights[1:] == 0), gains - penalty, 0)
        gains[active_set] = 0
        candidates = np.argsort(-gains, kind="stable")[
            : max(_INITIAL_CANDIDATES, len(active_set))
        ]
        if not (candidates := candidates[gains[candidates] > 2 * _TOLERANCE]).size:
            return weights
        active_set = np.union1d(np.flatnonzero(weights[1:]), candidates)


def _run_projected_newton(
    matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Run projected Newton steps to convergence, damping any step that would increase the loss."""
    penalties = np.append(0, np.full(len(weights) - 1, penalty))
    lower_bounds = np.append(-np.inf, np.zeros(len(weights) - 1))

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (matrix @ coefs)).sum()
            + penalties @ coefs
        )

    damping = 1.0
    while True:
        probs = _sigmoid(matrix @ weights)
        gradient = (probs - labels) @ matrix + penalties
        is_free = (weights > lower_bounds) | (gradient < 0)
        if np.abs(gradient[is_free]).max() <= _TOLERANCE:
            return weights
        hessian = matrix[:, is_free].T * (probs * (1 - probs)) @ matrix[:, is_free]
        current_loss = compute_loss(weights)
        trial_weights = weights.copy()
        while True:
            step = np.linalg.solve(
                hessian + damping * np.eye(len(hessian)), gradient[is_free]
            )
            trial_weights[is_free] = np.maximum(
                lower_bounds[is_free], weights[is_free] - step
            )
            if compute_loss(trial_weights) <= current_loss:
                break
            damping *= 4
        weights = trial_weights
        damping = max(1e-6, damping / 2)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
