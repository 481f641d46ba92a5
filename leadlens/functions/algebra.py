"""NumPy operations on matrices with one row per example, shared by the scoring operators and the trained models."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities that sum to 1."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def pair_term(x: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute the pairwise interaction term of a factorization machine in linear time (Rendle 2010)."""
    return 0.5 * (np.square(x @ factors) - np.square(x) @ np.square(factors)).sum(
        axis=1
    )


def compute_cross_states(
    x: np.ndarray, kernels: np.ndarray, biases: np.ndarray
) -> list[np.ndarray]:
    """Return ``x`` followed by the output of each cross layer of a Deep & Cross Network (Wang et al. 2017)."""
    states = [x]
    for kernel, bias in zip(kernels, biases):
        states.append(x * (states[-1] @ kernel)[:, None] + bias + states[-1])
    return states
