"""Regularised logistic regression for the bounded samples and histograms used by classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        """Return the transposed matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    positives: np.ndarray,
    totals: np.ndarray,
    lasso: np.ndarray | float = 0.0,
    ridge: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights to rows with ``positives`` out of ``totals`` observations.

    Minimises the summed log loss plus ``lasso * |w| + ridge * w^2 / 2`` per weight, by accelerated
    proximal gradient descent (FISTA; Beck and Teboulle, 2009). Half a pseudo-observation with no
    features is added to each class, which keeps the intercept finite when only one class is
    present, and makes it 0 for empty input.
    """
    features_t = features.transpose()
    n_features = features.shape[1]
    lasso, ridge = (
        np.append(0.0, np.broadcast_to(reg, n_features)) for reg in (lasso, ridge)
    )

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] + features @ params[1:]
        data_loss = totals @ np.logaddexp(0, logits) - positives @ logits
        return data_loss + np.logaddexp(0, params[0]) - params[0] / 2, logits

    coef = lookahead = np.zeros(n_features + 1)
    lr, momentum_steps = 1.0, 0
    for _ in range(_MAX_STEPS):
        loss, logits = log_loss(lookahead)
        residuals = totals * sigmoid(logits) - positives
        grad = np.append(
            residuals.sum() + sigmoid(lookahead[0]) - 0.5, features_t @ residuals
        )
        lr *= 2.4
        while True:
            lr /= 2
            new_coef = lookahead - lr * grad
            new_coef = (
                np.sign(new_coef)
                * np.maximum(abs(new_coef) - lr * lasso, 0)
                / (1 + lr * ridge)
            )
            step = new_coef - lookahead
            if log_loss(new_coef)[0] <= loss * (
                1 + 1e-12
            ) + grad @ step + step @ step / (2 * lr):
                break
        momentum_steps = 0 if step @ (new_coef - coef) < 0 else momentum_steps + 1
        coef, lookahead = new_coef, new_coef + momentum_steps / (momentum_steps + 3) * (
            new_coef - coef
        )
        if abs(step).max() < _TOLERANCE * lr * (totals.sum() + 1):
            break
    return float(coef[0]), coef[1:]
