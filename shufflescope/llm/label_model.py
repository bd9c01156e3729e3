"""Estimate the accuracy of heuristic labelling functions without ground truth, using expectation-maximisation.

Each labelling function has one accuracy on good texts and one on junk, and their errors are assumed to be
conditionally independent (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm", 1979). Texts with the same votes have the same posterior, so fitting only needs a count per vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shufflescope.llm.regression import logistic

JUNK, ABSTAIN, GOOD = -1, 0, 1

# The priors assume that a labelling function accepts nearly all good texts and rejects half of the junk. These
# (correct, incorrect) pseudo-counts prevent label switching and keep a junk-free corpus from being split in two.
_GOOD_ACCURACY_PRIOR = (19.0, 1.0)
_JUNK_ACCURACY_PRIOR = (1.0, 1.0)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labelling function's accuracy on good texts and on junk."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns (one column per labelling function), weighted by their text ``counts``."""
        p_good = 0.9 * 0.3 ** (votes == JUNK).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                _estimate_accuracies(
                    votes, GOOD, counts * p_good, _GOOD_ACCURACY_PRIOR
                ),
                _estimate_accuracies(
                    votes, JUNK, counts * (1 - p_good), _JUNK_ACCURACY_PRIOR
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes. Abstentions are ignored."""
        good_weights = np.log(self.accuracy_on_good) - np.log1p(-self.accuracy_on_junk)
        junk_weights = np.log(self.accuracy_on_junk) - np.log1p(-self.accuracy_on_good)
        prior_log_odds = np.log(self.good_share) - np.log1p(-self.good_share)
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


def _estimate_accuracies(
    votes: np.ndarray, label: int, weights: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (weights @ (votes == label) + prior[0]) / (
        weights @ (votes != ABSTAIN) + sum(prior)
    )
