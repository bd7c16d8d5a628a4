"""Generative label model that infers a latent binary label from noisy labeling functions (LFs).

Based on data programming (Ratner et al., 2016). Conditioned on the label, each LF depends on at
most one other, and the dependencies form the tree that maximizes conditional mutual information
(Chow and Liu, 1968). This avoids double counting correlated LFs. The model is fitted by
expectation maximization (EM) on document counts per vote pattern, not on individual documents.
"""

from typing import NamedTuple

import numpy as np

_SMOOTHING = 0.25
_EM_ITERATIONS = 30


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    `fire_rates` is indexed by `[label, lf, vote of parents[lf]]`. The tree's root has parent -1.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary `votes`."""
        rates = self.fire_rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes == 1, rates, 1 - rates)).sum(axis=2)
        log_odds = (
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior / (1 - self.prior))
        )
        return logistic(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, their `counts` and their `labels` (0, 1 or NaN if unknown).

    Known labels stay fixed, and their total weight is at least that of the unlabeled rows. This
    keeps the latent label from drifting to an unrelated feature of the corpus. Without labeled
    examples of both classes, initialization assumes that two votes indicate a positive.
    """
    is_labeled = ~np.isnan(labels)
    labeled_weight = max(
        1, counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1)
    )
    weights = counts * np.where(is_labeled, labeled_weight, 1)
    posteriors = _initialize_posteriors(votes, weights)
    if len(np.unique(labels[is_labeled])) == 2:
        posteriors = _maximization_step(
            votes[is_labeled], weights[is_labeled], labels[is_labeled]
        ).posterior(votes)
    for _ in range(_EM_ITERATIONS):
        model = _maximization_step(
            votes, weights, np.where(is_labeled, labels, posteriors)
        )
        posteriors = model.posterior(votes)
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _initialize_posteriors(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Initialize posteriors from a weighted vote in which correlated LFs share one vote.

    The vote threshold is lowered when few independent LFs ever fire.
    """
    mutual_info = _mutual_information(votes, weights)
    vote_weights = 1 / np.maximum(
        (mutual_info > 0.5 * np.diag(mutual_info)).sum(axis=0), 1
    )
    threshold = min(1.5, 0.5 * votes.any(axis=0) @ vote_weights)
    return np.where(
        (votes @ vote_weights > threshold) & (votes.sum(axis=1) >= 2), 0.9, 0.01
    )


def _maximization_step(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    class_weights = np.array([weights * (1 - posteriors), weights * posteriors])
    parents = _maximum_spanning_tree(
        sum(_mutual_information(votes, w) for w in class_weights)
    )
    parent_votes = _parent_votes(votes, parents)
    fire_counts = np.stack(
        [class_weights @ (votes * (parent_votes == vote)) for vote in (0, 1)], axis=2
    )
    parent_counts = np.stack(
        [class_weights @ (parent_votes == vote) for vote in (0, 1)], axis=2
    )
    correct_counts = class_weights[1] @ votes + class_weights[0] @ (1 - votes)
    total = weights.sum() + 1
    return LabelModel(
        prior=(class_weights[1].sum() + _SMOOTHING) / total,
        parents=parents,
        fire_rates=(fire_counts + _SMOOTHING) / (parent_counts + 2 * _SMOOTHING),
        accuracies=correct_counts / total,
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between LFs, scaled by the total weight."""
    indicators = np.array([1 - votes, votes], float)
    joint = (
        np.array([[(a.T * weights) @ b for b in indicators] for a in indicators]) + 1e-9
    )
    expected = (
        joint.sum(axis=1, keepdims=True) * joint.sum(axis=0) / joint.sum(axis=(0, 1))
    )
    return (joint * np.log(joint / expected)).sum(axis=(0, 1))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
