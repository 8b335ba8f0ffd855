"""A generative label model for noisy, correlated voters, fitted by expectation-maximization.

Votes are generated from a latent label. Given the label, each vote may also depend on one other
vote, its parent in a Chow-Liu tree, so correlated voters are not counted as independent evidence.
Fitting needs only the count of each vote pattern, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forumflow.llm.training import sigmoid

_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    # joint[label, i, a, j, b] is the probability P(label, voter i votes a, voter j votes b).
    joint: np.ndarray
    # Each voter's parent; a voter that depends only on the label is its own parent.
    parents: np.ndarray

    @property
    def _marginal(self) -> np.ndarray:
        return self.joint[:, :, :, 0].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter's vote matches the label."""
        return self._marginal[0, :, 0] + self._marginal[1, :, 1]

    @property
    def correlations(self) -> np.ndarray:
        """For each pair of voters, the mutual information of their votes given the label."""
        return _conditional_mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        marginal = self._marginal
        voters = np.arange(len(self.parents))
        prior = marginal[:, 0].sum(axis=-1)
        root_probs = marginal[:, voters, votes] / prior[:, None, None]
        parent_votes = votes[:, self.parents]
        child_probs = (
            self.joint[:, voters, votes, self.parents, parent_votes]
            / marginal[:, self.parents, parent_votes]
        )
        log_likelihood = np.log(
            np.where(self.parents == voters, root_probs, child_probs)
        ).sum(axis=-1)
        return sigmoid(
            np.log(prior[1] / prior[0]) + log_likelihood[1] - log_likelihood[0]
        )


def fit_label_model(
    votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, steps: int = 100
) -> LabelModel:
    """Fit the model to the distinct patterns in ``votes`` (0 or 1) and their document counts.

    For each pattern, ``unlabelled`` counts the documents with an unknown label, and ``labelled[y]``
    those with label ``y``. Labelled documents are optional. If present, they are upweighted to match
    the total weight of the unlabelled ones, which keeps the latent label aligned with the true one.
    """
    labelled_weights = labelled * max(unlabelled.sum() / max(labelled.sum(), 1), 1)
    initial_probs = 1 - 0.95 * 0.5 ** votes.sum(axis=1)
    posterior = (labelled[1] + initial_probs) / (labelled.sum(axis=0) + 1)
    num_docs = max(unlabelled.sum() + labelled.sum(), 2)
    num_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=-1)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    for step in range(steps):
        expected_counts = labelled_weights + unlabelled * np.stack(
            [1 - posterior, posterior]
        )
        pair_counts = (
            np.stack([(one_hot.T * counts) @ one_hot for counts in expected_counts])
            + _PSEUDO_COUNT
        )
        joint = pair_counts.reshape(2, num_voters, 2, num_voters, 2) / (
            expected_counts.sum() + 8 * _PSEUDO_COUNT
        )
        # Penalize each edge's two parameters by the Bayesian information criterion. Anneal from a
        # higher penalty, or early edges would absorb the agreement that is due to the label.
        edge_penalty = max(np.log(num_docs) / num_docs, 0.1 * 0.95**step)
        model = LabelModel(
            joint,
            _max_spanning_forest(_conditional_mutual_information(joint), edge_penalty),
        )
        posterior = model.posterior(votes)
    return model


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    prior = marginal_i.sum(axis=2, keepdims=True)
    return (joint * np.log(joint * prior / (marginal_i * marginal_j))).sum(
        axis=(0, 2, 4)
    )


def _max_spanning_forest(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest (Prim) of edges above ``threshold``."""
    parents = np.arange(len(weights))
    best_weights = np.full(len(weights), threshold)
    is_unvisited = np.ones(len(weights), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_weights, -np.inf).argmax()
        is_unvisited[node] = False
        is_improved = is_unvisited & (weights[node] > best_weights)
        parents[is_improved], best_weights[is_improved] = (
            node,
            weights[node, is_improved],
        )
    return parents
