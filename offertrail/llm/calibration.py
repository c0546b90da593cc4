"""Convert classifier logits into calibrated probabilities.

Both methods fit against smoothed labels (Platt, 1999). Without smoothing, a perfectly classified
calibration set would drive every probability to 0 or 1.
"""

from __future__ import annotations

import numpy as np

_MAX_TEMPERATURE = 20.0
_N_ITERATIONS = 50


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss; 1 with no rows or fewer than two classes."""
    n_rows, n_classes = logits.shape
    if not n_rows or n_classes < 2:
        return 1.0
    smoothing = 1 / (n_rows + 2)
    targets = np.full(logits.shape, smoothing / (n_classes - 1))
    targets[np.arange(n_rows), labels] = 1 - smoothing
    # Bisect: the loss is convex in the inverse temperature, so its gradient changes sign once.
    low, high = 1 / _MAX_TEMPERATURE, _MAX_TEMPERATURE
    for _ in range(_N_ITERATIONS):
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(mid)


def fit_sigmoid(
    margins: np.ndarray, is_positive: np.ndarray, positive_prior: float
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map margins to log-odds.

    The intercept is corrected for ``positive_prior``, as the sample may have a different class
    balance. Returns the identity mapping if either class is missing.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(is_positive, 1 - 1 / (n_positive + 2), 1 / (n_negative + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_N_ITERATIONS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    prior_shift = np.log(
        positive_prior / (1 - positive_prior) * n_negative / n_positive
    )
    return float(coefs[0]), float(coefs[1] + prior_shift)
