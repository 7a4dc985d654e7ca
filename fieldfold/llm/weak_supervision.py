"""Learn from labeling function votes without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Spark counts each combination of votes and features across the corpus. There are only a few thousand
combinations, and their counts are sufficient statistics for both estimators in this module.
"""

from __future__ import annotations

import numpy as np

# Weight of the prior accuracies, in votes. Keeps the estimates close to the prior on a small corpus.
PRIOR_VOTES = 20


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    priors: np.ndarray,
    max_iterations: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeling function accuracies and per-row positive probabilities by expectation-maximisation.

    ``votes`` has one row per combination, weighted by ``counts``, and one column per labeling function. The
    functions are assumed to make independent errors and to be no worse than chance; ``priors`` holds their
    prior accuracies. Rows flagged in ``known_positive`` always have probability 1.
    """
    accuracies = priors
    for _ in range(max_iterations):
        positive_probs = np.where(
            known_positive, 1.0, _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        )
        correct_votes = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        updated = np.clip(
            (correct_votes + PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
            0.999,
        )
        if np.allclose(updated, accuracies, rtol=0, atol=1e-9):
            break
        accuracies = updated
    return accuracies, positive_probs


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.1,
    max_iterations: int = 200,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_iterations):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < 1e-8:
            break
    return weights
