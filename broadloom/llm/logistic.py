"""Logistic regression for the span and toxicity classifiers, which have few features and bounded row counts."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Return the MAP weights under a unit-variance Gaussian prior centered on ``prior_mean``.

    Each row represents ``counts`` examples, of which the fraction ``targets`` is positive. With no rows, the result
    equals ``prior_mean``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (np.logaddexp(0, logits) - targets * logits) + 0.5 * np.sum(
            (weights - prior_mean) ** 2
        )

    weights = np.array(prior_mean, float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior_mean
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
