"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from depotlake.llm.batches import lengths_to_offsets


def _forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log odds of label 1 at each position, given all preceding positions in its sequence."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()
    messages = np.zeros(len(emissions))
    for step in range(1, lengths.max(initial=0)):
        prev_idx = starts[: active_counts[step]] + step - 1
        scores = np.logaddexp(
            transitions[0],
            (messages[prev_idx] + emissions[prev_idx])[:, None] + transitions[1],
        )
        messages[prev_idx + 1] = scores[:, 1] - scores[:, 0]
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex objective returning (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), 1 + np.abs(gradient).sum(keepdims=True))
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -(gradient @ direction) <= 1e-7 * (1 + value):
            break
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


@dataclass(frozen=True)
class ChainCrf:
    """A CRF where ``weights`` map features to emission scores for label 1 and ``transitions[a, b]`` scores a -> b.

    Sequences are concatenated along the rows of ``features``, and ``lengths`` gives the length of each.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights.astype(features.dtype)).astype(float)

    def _forward_backward(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backward = _forward_messages(
            emissions[::-1], lengths[::-1], self.transitions.T
        )[::-1]
        return _forward_messages(emissions, lengths, self.transitions), backward

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each position's marginal probability of label 1, given the emission scores of its full sequence."""
        return _sigmoid(emissions + sum(self._forward_backward(emissions, lengths)))

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (weights first, then transitions)."""
        emissions = self.evidence(features)
        forward, backward = self._forward_backward(emissions, lengths)
        prefix_scores = forward + emissions
        suffix_scores = emissions + backward
        final_idx = lengths.cumsum() - 1
        nonfinal_idx = np.delete(np.arange(len(labels)), final_idx)
        log_partition = np.logaddexp(
            self.transitions[0, 0], prefix_scores[nonfinal_idx] + self.transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, prefix_scores[final_idx]).sum()

        left = prefix_scores[nonfinal_idx]
        right = suffix_scores[nonfinal_idx + 1]
        pair_scores = np.stack(
            [np.zeros(len(nonfinal_idx)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed_counts = np.bincount(
            2 * labels[nonfinal_idx] + labels[nonfinal_idx + 1], minlength=4
        )

        residuals = (_sigmoid(prefix_scores + backward) - labels).astype(features.dtype)
        nll = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts
        )
        return nll, np.concatenate(
            [residuals @ features, expected_counts - observed_counts]
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        l2: float = 0.3,
        max_iter: int = 80,
    ) -> "ChainCrf":
        """Fit by maximizing the L2-regularized log-likelihood. With no training sequences, every marginal is 0.5."""

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = build_model(parameters).loss(features, lengths, labels)
            return nll + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

        return build_model(
            _minimize_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
        )
