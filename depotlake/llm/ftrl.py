"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-weight learning rate ``alpha / (beta + gradient norm)`` and L1/L2 regularization."""

    alpha: float = 0.5
    beta: float = 0.01
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 2

    def _leader(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized cumulative linearized loss; exactly 0 where ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: Sequence[Example],
        n_features: int,
        n_classes: int,
        seed: int = 0,
    ) -> np.ndarray:
        """Train on the examples and return a weight matrix of shape ``(n_features, n_classes)``."""
        z, grad_norms = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                feature_idx, values, label = examples[i]
                active_z = z.take(feature_idx, axis=0)
                active_norms = grad_norms.take(feature_idx, axis=0)
                weights = self._leader(active_z, active_norms)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_norms[feature_idx] = updated_norms = np.sqrt(
                    active_norms**2 + gradient**2
                )
                z[feature_idx] = (
                    active_z
                    + gradient
                    - (updated_norms - active_norms) / self.alpha * weights
                )
        return self._leader(z, grad_norms)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out examples, or 1 if there are none.

    Labels are smoothed with one pseudo-example; otherwise perfect predictions would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_classes = logits.shape[1]
    targets = (np.eye(n_classes)[labels] * len(labels) + 1 / n_classes) / (
        len(labels) + 1
    )
    return min(
        np.geomspace(0.05, 20, 121),
        key=lambda t: -(targets * np.log(softmax(logits / t) + 1e-300)).sum(),
    )
