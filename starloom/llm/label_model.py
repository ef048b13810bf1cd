"""Weak supervision: fit a label model and a classifier from labeler votes, without ground truth.

Both steps need only the count of each combination of votes and features. Spark aggregates these
over the whole corpus. The features bound the number of combinations, so fitting itself is cheap.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

AGAINST, ABSTAIN, FOR = range(3)
# The prior's weight is a fixed pseudocount plus a fraction of the candidate count. This determines
# which class is positive at any corpus size, while everything else is learned from the data.
_PRIOR_ROWS, _PRIOR_SHARE = 200, 0.25
_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Positive class prior ``share`` and vote probabilities ``votes[labeler, label, vote]``."""

    share: float
    votes: np.ndarray

    def joint(self, patterns: np.ndarray) -> np.ndarray:
        """Return the joint probability of each vote pattern and each class."""
        likelihoods = [
            vote_probs.T[vote] for vote_probs, vote in zip(self.votes, patterns.T)
        ]
        return np.prod(likelihoods, axis=0) * [1 - self.share, self.share]

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        joint = self.joint(patterns)
        return joint[:, 1] / joint.sum(axis=1)

    @property
    def reliabilities(self) -> np.ndarray:
        """Accuracy of each labeler, excluding abstentions."""
        joint = self.votes * np.array([1 - self.share, self.share])[:, None]
        correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        return correct / (correct + joint[:, 0, FOR] + joint[:, 1, AGAINST])


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, prior: LabelModel
) -> LabelModel:
    """Fit the Dawid-Skene (1979) model by expectation-maximisation with a Dirichlet prior.

    Learns the class balance and each labeler's accuracy. Abstention rates stay fixed at the prior.
    If they were learned too, two labelers covering different positive spans would be treated as
    indicators of opposite classes, and the votes of one would be inverted.
    """
    prior_weight = _PRIOR_ROWS + _PRIOR_SHARE * counts.sum()
    model = prior
    pseudocounts = prior_weight * np.array([1 - prior.share, prior.share])
    is_vote = np.arange(3) != ABSTAIN
    for _ in range(_ITERATIONS):
        posterior = model.posterior(patterns)
        expected_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        votes = np.einsum("pc,plv->lcv", expected_counts, np.eye(3)[patterns])
        class_counts = expected_counts.sum(axis=0) + pseudocounts
        smoothed_votes = (votes + prior.votes * pseudocounts[:, None]) * is_vote
        smoothed_votes *= (1 - prior.votes[:, :, [ABSTAIN]]) / smoothed_votes.sum(
            axis=2, keepdims=True
        )
        votes = np.where(is_vote, smoothed_votes, prior.votes)
        model = LabelModel(class_counts[1] / class_counts.sum(), votes)
    return model


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, label_model: LabelModel, num_levels: int
) -> np.ndarray:
    """Fit logistic regression to the soft labels and return one weight per feature and level.

    Each feature takes ``num_levels`` values, and the leading features are the votes. Every possible
    vote pattern gets a pseudocount, so the weights generalise to patterns not seen in the corpus.
    """
    num_labelers = len(label_model.votes)
    num_weights = features.shape[1] * num_levels
    all_patterns = np.array(list(product(range(3), repeat=num_labelers)))
    one_hot_votes = np.eye(num_levels)[all_patterns].reshape(len(all_patterns), -1)
    design = np.vstack(
        [
            np.eye(num_levels)[features].reshape(len(features), num_weights),
            np.pad(one_hot_votes, ((0, 0), (0, num_weights - one_hot_votes.shape[1]))),
        ]
    )
    targets = label_model.posterior(
        np.vstack([features[:, :num_labelers], all_patterns])
    )
    pseudocount = (_PRIOR_ROWS + _PRIOR_SHARE * counts.sum()) / len(all_patterns)
    sample_weights = np.append(counts, np.full(len(all_patterns), pseudocount))
    sample_weights = sample_weights / sample_weights.sum()
    ridge = np.where(np.arange(num_weights) < num_labelers * num_levels, 1e-5, 1e-2)
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    inv_hessian_bound = np.linalg.inv(
        design.T * sample_weights @ design / 4 + np.diag(ridge)
    )
    weights = np.zeros(num_weights)
    for _ in range(_ITERATIONS):
        errors = 0.5 + 0.5 * np.tanh(design @ weights / 2) - targets
        weights -= inv_hessian_bound @ (
            design.T @ (sample_weights * errors) + ridge * weights
        )
    return weights
