"""Probability calibration with logistic regression."""

import numpy as np

_RIDGE_PENALTY = 0.1
_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty by Newton's method and return the intercept and slopes.

    A negative pseudo-observation with all-zero features is always added, so empty input gives a probability below 0.5.
    """
    inputs = np.pad(features, ((0, 1), (1, 0)))
    inputs[:, 0] = 1
    labels = np.append(labels, 0)
    weights = np.append(weights, 1)
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(inputs @ coefficients)
        gradient = (
            inputs.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefficients
        )
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
