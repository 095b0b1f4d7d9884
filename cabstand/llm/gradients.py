"""Helpers for stochastic gradient descent on the logistic loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BATCH_SIZE = 64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or zero if there are no examples."""
    return float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))


def iter_minibatches(
    n_rows: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``n_steps`` minibatches of row indices, reshuffling the rows for each epoch."""
    remaining = np.empty(0, np.int64)
    for _ in range(n_steps if n_rows else 0):
        if len(remaining) < BATCH_SIZE:
            remaining = np.concatenate([remaining, rng.permutation(n_rows)])
        yield remaining[:BATCH_SIZE]
        remaining = remaining[BATCH_SIZE:]


class Adagrad:
    """Adagrad optimizer with per-parameter adaptive learning rates (Duchi et al., 2011)."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, weight_decay: float = 0.0
    ) -> None:
        self.values = values
        self.rate = learning_rate
        self.decay = weight_decay
        self._squares = np.ones_like(values)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient step with weight decay to the rows at ``indices`` (must be unique)."""
        gradient = gradient + self.decay * self.values[indices]
        self._squares[indices] += gradient**2
        self.values[indices] -= self.rate * gradient / np.sqrt(self._squares[indices])
