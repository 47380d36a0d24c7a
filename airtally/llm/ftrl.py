"""Sparse logistic regression trained with FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Every
coordinate has its own learning rate, and L1 regularization keeps most weights at exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit the model and return its weights.

        Each example is an array of distinct feature indices. A feature has the same value in
        every example that contains it, given by ``feature_values``.
        """
        # Per-feature state: value, adjusted gradient sum (z), and L2 norm of past gradients.
        state = np.column_stack([feature_values, np.zeros((len(feature_values), 2))])
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                features = examples[example_idx]
                feature_state = state.take(features, axis=0)
                values, z, grad_norm = feature_state.T
                weights = self._weights(z, grad_norm)
                gradient = (sigmoid(weights @ values) - labels[example_idx]) * values
                new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
                z += gradient - (new_grad_norm - grad_norm) / self.alpha * weights
                grad_norm[:] = new_grad_norm
                state[features] = feature_state
        return self._weights(state[:, 1], state[:, 2])

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)
