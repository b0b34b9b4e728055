"""A generative label model that combines votes from noisy labelling functions into a latent label probability.

Each labelling function (LF) votes for label 1 or abstains. Given the label, each LF depends on at most one other:
the LFs form a forest of the strongest dependencies (Chow and Liu, 1968; Friedman, Geiger and Goldszmidt, 1997), so
that correlated LFs are not double-counted. Expectation maximization learns the forest and the probabilities from
the frequency of each vote pattern. Ground-truth labels help but are optional.
"""

from dataclasses import dataclass

import numpy as np

from tallygraph.llm.learning import sigmoid

_ITERATIONS = 50
_PSEUDO_COUNT = 0.1

# Weaker correlations are attributed to the label. Modelling them all as dependencies would make the label redundant.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """``pairs[y, i, j, a, b]`` is the joint probability of label y, vote a from LF i and vote b from LF j.

    ``parents`` holds the index of each LF's parent in the dependency forest; a root is its own parent.
    """

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit on ``votes``, one pattern per row, with frequencies ``counts`` and ``labels`` of 0, 1 or NaN.

        Labelled rows get at least as much total weight as unlabelled rows, which anchors the latent label to the
        known labels. An unlabelled pattern is initialized to label 1 if it has at least two votes.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts * np.where(
            is_labelled,
            max(1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)),
            1,
        )
        soft_labels = (votes.sum(axis=1) >= 2).astype(float)
        for _ in range(_ITERATIONS):
            model = cls._from_guesses(
                votes, weights, np.where(is_labelled, labels, soft_labels)
            )
            soft_labels = model.posterior(votes)
        return model

    @classmethod
    def _from_guesses(
        cls, votes: np.ndarray, weights: np.ndarray, soft_labels: np.ndarray
    ) -> "LabelModel":
        n_lfs = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        cooccurrences = np.stack(
            [
                one_hot.T * (weights * probs) @ one_hot
                for probs in (1 - soft_labels, soft_labels)
            ]
        )
        pairs = (
            cooccurrences.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
            + _PSEUDO_COUNT
        )
        pairs /= pairs.sum(axis=(0, 3, 4), keepdims=True)
        tree = cls(
            pairs, _maximum_spanning_tree(_conditional_mutual_information(pairs))
        )
        lf_indices = np.arange(n_lfs)
        return cls(
            pairs,
            np.where(
                tree.correlations[lf_indices, tree.parents] >= _MIN_CORRELATION,
                tree.parents,
                lf_indices,
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        priors = self._marginals[:, 0].sum(axis=1, keepdims=True)
        log_probs = np.log(priors).repeat(len(votes), axis=1)
        for lf, parent in enumerate(self.parents):
            if parent == lf:
                log_probs += np.log(self._marginals[:, lf] / priors)[:, votes[:, lf]]
            else:
                joint = self.pairs[:, parent, lf]
                log_probs += np.log(joint / joint.sum(axis=2, keepdims=True))[
                    :, votes[:, parent], votes[:, lf]
                ]
        return sigmoid(log_probs[1] - log_probs[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each LF when it does not abstain."""
        return self._marginals[1, :, 1] / self._marginals[:, :, 1].sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LF votes, controlling for the label."""
        priors = self.pairs.sum(axis=(3, 4))
        marginal_i = self.pairs[..., 1, :].sum(axis=3)
        marginal_j = self.pairs[..., 1].sum(axis=3)
        covariances = (self.pairs[..., 1, 1] - marginal_i * marginal_j / priors).sum(
            axis=0
        )
        variances = (marginal_i - marginal_i**2 / priors).sum(axis=0)
        return covariances / np.sqrt(variances * variances.T)

    @property
    def _marginals(self) -> np.ndarray:
        """The joint probability of label y and vote a from LF i, indexed as ``[y, i, a]``."""
        return self.pairs[:, :, 0].sum(axis=3)


def _conditional_mutual_information(pairs: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditioned on the label."""
    independent_joint = (
        pairs.sum(4, keepdims=True)
        * pairs.sum(3, keepdims=True)
        / pairs.sum((3, 4), keepdims=True)
    )
    return (pairs * np.log(pairs / independent_joint)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
