"""Logistic regression on a bounded sample using Newton's method."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 50
TOLERANCE = 1e-4
BATCH_SIZE = 4096


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def with_bias(*columns: np.ndarray) -> np.ndarray:
    """Stack the columns into a feature matrix with a leading bias column of ones."""
    return np.column_stack([np.ones(len(columns[0])), *columns])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    precision: float | np.ndarray,
    prior_mean: np.ndarray | None = None,
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior centred on ``prior_mean`` (zero by default).

    The prior's ``precision`` is a scalar or a matrix. Returns the prior mean if there are no rows.
    """
    precision = (
        precision if np.ndim(precision) else precision * np.eye(features.shape[1])
    )
    prior_mean = (
        np.zeros(features.shape[1])
        if prior_mean is None
        else np.asarray(prior_mean, float)
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels
        return (
            log_loss + (weights - prior_mean) @ precision @ (weights - prior_mean) / 2
        )

    weights = prior_mean
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + precision @ (weights - prior_mean)
        hessian = precision.copy()
        for start in range(0, len(features), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            scaled = (
                features[batch] * np.sqrt(probs[batch] * (1 - probs[batch]))[:, None]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while gradient @ step > TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if gradient @ step <= TOLERANCE:
            break
    return weights
