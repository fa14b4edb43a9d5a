"""Aggregate noisy votes into probabilistic labels (Dawid and Skene, 1979) and fit a classifier to them.

Both models are fitted on small tables aggregated in Spark: one row per vote pattern, and a bounded set of examples.
"""

from dataclasses import dataclass

import numpy as np

_EM_STEPS = 200
_GRADIENT_STEPS = 300
_PRIOR_VOTES = 20.0
_RELIABILITY_RANGE = (0.5, 0.97)
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.1


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the prior probability that the true label is 1."""

    reliabilities: np.ndarray
    prior: float

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes (1, -1 or 0 per labeler)."""
        return _logistic(_log_odds(self.prior) + votes @ _log_odds(self.reliabilities))

    def fitted(self, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Estimate the reliabilities by expectation-maximisation, using the current values as a pseudo-count prior."""
        model, total_votes = self, counts @ np.abs(votes)
        for _ in range(_EM_STEPS):
            posterior = model.probabilities(votes)
            correct_votes = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            estimates = (correct_votes + _PRIOR_VOTES * self.reliabilities) / (
                total_votes + _PRIOR_VOTES
            )
            model = LabelModel(np.clip(estimates, *_RELIABILITY_RANGE), self.prior)
        return model


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets``. Each row of ``features`` lists its active feature indices."""
    weights = np.zeros(num_features)
    squared_grad_sum = np.full(num_features, 1e-12)
    for _ in range(_GRADIENT_STEPS):
        errors = sample_weights * (_logistic(weights[features].sum(axis=1)) - targets)
        gradient = (
            np.bincount(
                features.ravel(), np.repeat(errors, features.shape[1]), num_features
            )
            + _L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
