"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on one row per distinct combination of inputs, weighted by its count, so
training cost does not depend on the total number of examples.
"""

from dataclasses import dataclass

import numpy as np

# Prior firing rates of a labeler on the class it votes against and the class it votes for,
# followed by the strength of that prior as a pseudo-count.
_PRIOR_RATES = (0.02, 0.5)
_PRIOR_EXAMPLES = 10

_TOLERANCE = 1e-9
_WEIGHT_DECAY = 0.05


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Positive-class probability for each row and estimated precision for each labeler."""

    posteriors: np.ndarray
    reliabilities: np.ndarray


def fit_label_model(
    groups: np.ndarray, fired: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Estimate each labeler's per-class firing rate by expectation-maximisation.

    ``groups`` one-hot encodes each row's group, which has its own class prior. Rows with no
    positive vote are treated as negative, which makes the classes identifiable. A labeler may be
    estimated as uninformative, but its polarity is never inverted.
    """
    has_positive_vote = fired[:, votes > 0].any(axis=1)
    prior_rates = np.where(
        votes > 0, np.c_[list(_PRIOR_RATES)], np.c_[list(_PRIOR_RATES[::-1])]
    )
    rates = prior_rates
    class_priors = np.full((2, groups.shape[1]), 0.5)
    prev_objective = -np.inf
    while True:
        log_joint = (
            fired @ np.log(rates).T
            + ~fired @ np.log1p(-rates).T
            + groups @ np.log(class_priors).T
        )
        log_joint[~has_positive_vote, 1] = -np.inf
        log_evidence = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
        posteriors = np.exp(log_joint - log_evidence[:, None])

        log_prior = _PRIOR_EXAMPLES * (
            prior_rates * np.log(rates) + (1 - prior_rates) * np.log1p(-rates)
        )
        objective = counts @ log_evidence + log_prior.sum() + np.log(class_priors).sum()
        expected_counts = posteriors.T * counts
        vote_counts = expected_counts @ fired + _PRIOR_EXAMPLES * prior_rates
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            correct_counts = np.where(votes > 0, vote_counts[1], vote_counts[0])
            return LabelModel(
                posteriors[:, 1], correct_counts / vote_counts.sum(axis=0)
            )

        class_sizes = expected_counts.sum(axis=1, keepdims=True) + _PRIOR_EXAMPLES
        rates = vote_counts / class_sizes
        rates = np.where(
            votes * (rates[1] - rates[0]) > 0,
            rates,
            vote_counts.sum(axis=0) / class_sizes.sum(),
        )
        class_priors = (expected_counts @ groups + 1) / (counts @ groups + 2)
        prev_objective = objective


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression weights to soft targets using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + _WEIGHT_DECAY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + _WEIGHT_DECAY * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _WEIGHT_DECAY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) <= _TOLERANCE * loss(weights):
            return weights - step
        weights = weights - step
