"""A generative label model for weak supervision, with votes conditioned on a mostly unobserved class.

Each voter's vote probability depends on the class and on the vote of at most one other voter, so
correlated voters are not double-counted. The probabilities are fitted by expectation maximisation (EM).
Voters start out independent. After each fit, a dependency edge is added between the pair with the
highest conditional mutual information, until no significant pair remains (Friedman et al., 1997).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from millrace.llm.learning import sigmoid

# Prior probability of a vote on rows of the class the voter supports, and on rows of the other class.
PRIOR_PROBABILITIES = 0.3, 0.01
PRIOR_PSEUDOCOUNT = 2.0
ITERATIONS = 15


@dataclass(frozen=True)
class LabelModel:
    """`chances[class, parent's vote, voter]` is the conditional vote probability. A parent of -1 means none.

    `accuracies` holds the estimated fraction of each voter's votes that are correct, and `correlations`
    the pairwise mutual information between voters conditioned on the class, in nats.
    """

    positive_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> LabelModel:
        """Fit the model to distinct vote patterns, their counts and their labels (NaN if unlabelled).

        `polarities` marks the voters expected to support class 1. EM is initialised by majority vote.
        """
        predictions = (votes @ np.where(polarities, 1, -1) > 0).astype(float)
        parents = np.full(len(polarities), -1)
        while parents is not None:
            for _ in range(ITERATIONS):
                positive_probs = np.where(np.isnan(labels), predictions, labels)
                weights = counts * np.stack([1 - positive_probs, positive_probs])
                model = cls._maximise(votes, weights, polarities, parents)
                predictions = model.posterior(votes)
            model = replace(
                model, correlations=_conditional_mutual_information(votes, weights)
            )
            # Bayesian information criterion: an edge's two parameters must raise the log-likelihood by log(row count).
            parents = _add_strongest_edge(
                parents,
                model.correlations,
                np.log(counts.sum() + 2) / (counts.sum() + 1),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        vote_probs = self.chances[
            :, _parent_votes(votes, self.parents).astype(int), np.arange(votes.shape[1])
        ]
        negative_loglik, positive_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(
            positive_loglik
            - negative_loglik
            + np.log(self.positive_share / (1 - self.positive_share))
        )

    @classmethod
    def _maximise(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        polarities: np.ndarray,
        parents: np.ndarray,
    ) -> LabelModel:
        """Run the M-step: estimate the model from the expected class counts `weights[class, row]`."""
        class_totals = weights.sum(axis=1)
        vote_counts = weights @ votes
        prior_probs = np.where(
            np.stack([~polarities, polarities]), *PRIOR_PROBABILITIES
        )
        marginal_probs = (vote_counts + PRIOR_PSEUDOCOUNT * prior_probs) / (
            class_totals[:, None] + PRIOR_PSEUDOCOUNT
        )
        parent_voted = _parent_votes(votes, parents)
        prior = PRIOR_PSEUDOCOUNT * marginal_probs
        vote_probs = [
            (weights @ (votes & mask) + prior) / (weights @ mask + PRIOR_PSEUDOCOUNT)
            for mask in (~parent_voted, parent_voted)
        ]
        accuracies = (np.where(polarities, vote_counts[1], vote_counts[0]) + 0.5) / (
            vote_counts.sum(axis=0) + 1
        )
        return cls(
            (class_totals[1] + 0.1) / (class_totals.sum() + 1),
            parents,
            np.stack(vote_probs, axis=1),
            accuracies,
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _conditional_mutual_information(
    votes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    mutual_info = np.zeros((votes.shape[1],) * 2)
    eps = 1e-12
    for row_weights in weights:
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                joint = (left.T * row_weights) @ right
                independent = np.outer(row_weights @ left, row_weights @ right) / (
                    row_weights.sum() + eps
                )
                mutual_info += joint * np.log((joint + eps) / (independent + eps))
    return mutual_info / (weights.sum() + eps)


def _add_strongest_edge(
    parents: np.ndarray, edge_weights: np.ndarray, min_weight: float
) -> np.ndarray | None:
    """Return the forest plus the highest-weight edge that creates no cycle, or None if it is below `min_weight`."""

    def find_path_to_root(voter: int) -> list[int]:
        return (
            [voter]
            if parents[voter] < 0
            else [voter, *find_path_to_root(parents[voter])]
        )

    roots = np.array([find_path_to_root(voter)[-1] for voter in range(len(parents))])
    cross_tree_weights = np.where(roots[:, None] != roots, edge_weights, 0)
    if cross_tree_weights.max() < min_weight:
        return None
    parent, child = np.unravel_index(
        cross_tree_weights.argmax(), cross_tree_weights.shape
    )
    # Re-root the child's tree at the child, then attach it to the parent.
    new_parents = parents.copy()
    path = find_path_to_root(child)
    new_parents[path] = [parent, *path[:-1]]
    return new_parents
