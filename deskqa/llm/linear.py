"""Logistic regression on bounded training matrices."""

from __future__ import annotations

import numpy as np


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """P(label is 1) for each row; the last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps.

    The intercept starts at the base rate.  Without rows, or with one class
    only, the model is that (smoothed) base rate.
    """
    weights = np.zeros(x.shape[1] + 1)
    weights[-1] = logit(np.array((y.sum() + 0.5) / (len(y) + 1.0)))
    if not 0 < y.sum() < len(y):
        return weights
    a = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty = np.full(a.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(x, weights)
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(penalty), a.T @ (y - p) - penalty * weights)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def out_of_fold(x: np.ndarray, y: np.ndarray, folds: int = 5, ridge: float = 1.0) -> np.ndarray:
    """Each row's probability from a model that has not seen the row."""
    out = np.zeros(len(y))
    fold = np.arange(len(y)) % folds
    for k in range(folds):
        out[fold == k] = probability(x[fold == k], fit(x[fold != k], y[fold != k], ridge))
    return out
