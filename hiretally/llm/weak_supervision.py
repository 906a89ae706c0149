"""Weak supervision from labeler votes. Each row represents ``counts`` spans with identical evidence."""

import numpy as np

from hiretally.llm.boosting import sigmoid

# Prior on labeler accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17.0, 20.0
_TOLERANCE = 1e-8
_NUM_ITERATIONS = 150
_LEARNING_RATE = 0.5


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one column per labeler, with values 1, -1 or 0 (abstain). A single vote gives no evidence
    of its own accuracy, so only rows with at least two votes are used. Estimates are clipped to [0.5, 0.99].
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        posterior = sigmoid(votes @ log_odds(accuracies))
        expected_correct = (weights * posterior) @ (votes > 0) + (
            weights * (1 - posterior)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT)
            / (weights @ np.abs(votes) + _PRIOR_VOTES),
            0.5,
            0.99,
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def fit_logistic(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    size: int,
    offset: float,
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets`` using AdaGrad with a unit L2 penalty; return ``size`` weights.

    Features are sparse: example ``row_indices[i]`` has feature ``feature_indices[i]``. An example's margin
    is ``offset`` plus the sum of its feature weights.
    """
    active_features, feature_indices = np.unique(feature_indices, return_inverse=True)
    weights = np.zeros(len(active_features))
    squared_grad_sum = np.ones(len(active_features))
    for _ in range(_NUM_ITERATIONS):
        errors = counts * (
            sigmoid(
                offset
                + np.bincount(row_indices, weights[feature_indices], len(targets))
            )
            - targets
        )
        gradient = (
            np.bincount(feature_indices, errors[row_indices], len(active_features))
            + weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    dense_weights = np.zeros(size, np.float32)
    dense_weights[active_features] = weights
    return dense_weights
