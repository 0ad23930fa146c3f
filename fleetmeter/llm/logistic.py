"""Logistic regression on a bounded sample."""

from collections import deque

import numpy as np

from fleetmeter.llm.views import SparseFeatures

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8


def probability(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with the logistic (sigmoid) function."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseFeatures,
    n_features: int,
    targets: np.ndarray,
    ridge: float,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit with L-BFGS, adding `offsets` to the logits. Return `n_features` weights followed by the intercept."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights) + weights[-1] + offsets
        errors = probability(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + ridge * (
            weights @ weights
        ) / 2
        return (
            loss,
            np.append(features.transposed_times(errors, n_features), errors.sum())
            + ridge * weights,
        )

    weights = np.zeros(n_features + 1)
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-4 * loss:
            break
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ vector) / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - (grad_diff @ vector) / (step @ grad_diff)) * step
    return vector
