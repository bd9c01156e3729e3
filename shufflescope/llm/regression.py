"""Logistic regression with soft labels, trained on sparse examples within a single task."""

from __future__ import annotations

import numpy as np

from shufflescope.llm.arrays import list_sums, run_bounds

_STEPS = 200
_L2_PENALTY = 1e-5


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


class TrainingSet:
    """Accumulates sparse examples of dimension ``2 ** feature_bits``. Each must have at least one feature."""

    def __init__(self, feature_bits: int) -> None:
        self.count = self.entries = 0
        self._feature_bits = feature_bits
        self._parts: list[tuple[np.ndarray, ...]] = []

    def add(
        self,
        row_idx: np.ndarray,
        feature_idx: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Add one example per soft label (a probability). Values with the same row and feature index are summed."""
        keys = (row_idx + self.count) << self._feature_bits | feature_idx
        order = np.argsort(keys, kind="stable")
        bounds = run_bounds(keys[order])
        self._parts.append(
            (
                keys[order[bounds[:-1]]],
                list_sums(values[order], bounds, np.float64),
                labels,
            )
        )
        self.count += len(labels)
        self.entries += len(bounds) - 1

    def fit(self) -> np.ndarray:
        """Fit and return weights using Nesterov accelerated gradient descent on L2-regularized mean cross-entropy."""
        keys, values, labels = map(np.concatenate, zip(*self._parts))
        dim = 1 << self._feature_bits
        feature_idx = keys & dim - 1
        bounds = run_bounds(keys >> self._feature_bits)
        # The loss curvature is at most a quarter of the examples' mean squared norm, so this step size is stable.
        step_size = 1 / (values @ values / (4 * self.count) + _L2_PENALTY)
        weights = lookahead = np.zeros(dim)
        for iteration in range(_STEPS):
            errors = (
                logistic(list_sums(lookahead[feature_idx] * values, bounds, np.float64))
                - labels
            ) / self.count
            grad = (
                np.bincount(
                    feature_idx, np.repeat(errors, np.diff(bounds)) * values, dim
                )
                + _L2_PENALTY * lookahead
            )
            prev_weights = weights
            weights = lookahead - step_size * grad
            lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        return weights
