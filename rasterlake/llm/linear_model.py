"""Sparse multinomial logistic regression trained with follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise probabilities."""
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    n_classes: int,
    alpha: float = 0.5,
    l1: float = 1e-3,
    l2: float = 1e-4,
    epochs: int = 4,
    seed: int = 0,
    intercept: np.ndarray | None = None,
) -> np.ndarray:
    """Weights (features + 1 for the intercept, classes) with an elastic-net penalty.

    ``rows`` are (feature indices, values).  Weights are never stored while learning:
    each is worked out from its summed gradients, and is zero while these stay below ``l1``.
    A given ``intercept`` stays as it is.
    """
    z = np.zeros((n_features + 1, n_classes))
    n = np.zeros_like(z)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        zi = z[index]
        return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((1 + np.sqrt(n[index])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, value = rows[i]
            index, value = np.append(index, n_features), np.append(value, 1.0)
            w = weights(index)
            if intercept is not None:
                w[-1] = intercept
            error = softmax(value @ w)
            error[targets[i]] -= 1
            gradient = value[:, None] * error
            square = gradient * gradient
            before = n[index]
            z[index] += gradient - (np.sqrt(before + square) - np.sqrt(before)) / alpha * w
            n[index] = before + square
    learnt = weights(slice(None))
    if intercept is not None:
        learnt[-1] = intercept
    return learnt


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature that makes held-back ``targets`` likeliest, by golden-section search."""
    if not len(logits):
        return 1.0

    def loss(log_t: float) -> float:
        p = softmax(logits / np.exp(log_t))[np.arange(len(targets)), targets]
        return float(-np.log(np.maximum(p, 1e-12)).mean())

    low, high, ratio = np.log(0.05), np.log(20.0), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))
