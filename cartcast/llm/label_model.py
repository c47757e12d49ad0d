"""A generative label model for noisy, correlated labelling functions (after Ratner et al., 2016).

Each labelling function (LF) fires with its own probability given a latent class. LFs that are
correlated beyond what the class explains would be double-counted, so each may also depend on one
other LF; these dependencies form the Chow-Liu tree of the strongest correlations. The rates and the
tree are estimated by expectation maximisation, using only the row count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartcast.llm.logistic import sigmoid

_EM_ITERATIONS = 50
_PSEUDO_COUNT = 1.0
# Minimum fraction of an LF's class-conditional entropy that a dependency must explain. Weaker
# dependencies are indistinguishable from the effect of the class itself, and would absorb it.
_MIN_EXPLAINED = 0.15


@dataclass(frozen=True)
class LabelModel:
    """The fitted joint distribution of the class and the votes.

    Attributes:
        prior: The prior probability of class 1.
        parents: The index of the LF that each LF depends on, or its own index if there is none.
        joint: ``joint[c, a, i, b, j]`` is the probability that LFs i and j vote a and b in class c.
    """

    prior: float
    parents: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
    ) -> LabelModel:
        """Estimate the model from the distinct rows of 0/1 ``votes`` and their ``counts``.

        ``labels`` holds the class of labelled rows and NaN for unlabelled rows, for which
        ``guess`` gives the initial probability of class 1.
        """
        probs = guess
        for _ in range(_EM_ITERATIONS):
            probs = np.where(np.isnan(labels), probs, labels)
            model = cls._estimate(votes, np.array([1 - probs, probs]) * counts)
            probs = model.posterior(votes)
        return model

    @property
    def firing_rates(self) -> np.ndarray:
        """Each LF's firing rate in class 0 and class 1: its false and true positive rates."""
        return np.einsum("cii->ci", self.joint[:, 1, :, 1, :])

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability that it is correct when it fires."""
        false_pos, true_pos = self.firing_rates * [[1 - self.prior], [self.prior]]
        return true_pos / (false_pos + true_pos)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of ``votes``."""
        lfs = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        p_joint = self.joint[:, votes, lfs, parent_votes, self.parents]
        p_parent = self.joint[:, parent_votes, self.parents, parent_votes, self.parents]
        log_lik = np.log(p_joint / np.where(self.parents == lfs, 1, p_parent)).sum(
            axis=2
        )
        return sigmoid(log_lik[1] - log_lik[0] + np.log(self.prior / (1 - self.prior)))

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step: fit the model given each row's ``weights`` in class 0 and class 1."""
        n_lfs = votes.shape[1]
        class_sizes = weights.sum(axis=1)
        one_hot = np.hstack([1 - votes, votes]).astype(float)
        # Smooth each class with one pseudo-observation of independent LFs at their overall rates.
        base_rates = (weights.sum(axis=0) @ one_hot + 0.5) / (class_sizes.sum() + 1)
        independent = np.outer(base_rates, base_rates) * (
            1 - np.tile(np.eye(n_lfs), (2, 2))
        )
        pseudo = _PSEUDO_COUNT * (independent + np.diag(base_rates))
        joint = [
            ((one_hot.T * w) @ one_hot + pseudo) / (w.sum() + _PSEUDO_COUNT)
            for w in weights
        ]
        joint = np.reshape(joint, (2, 2, n_lfs, 2, n_lfs))

        marginals = np.einsum("caiai->cai", joint)
        lift = joint / np.einsum("cai,cbj->caibj", marginals, marginals)
        gain = np.einsum(
            "c,caibj->ij", class_sizes, joint * np.log(np.where(joint > 0, lift, 1))
        )
        explained = gain / np.minimum.outer(gain.diagonal(), gain.diagonal()).clip(
            1e-12
        )
        parents = _maximum_spanning_forest(
            (gain - np.log(class_sizes.sum() + 2)) * (explained > _MIN_EXPLAINED)
        )
        return cls((class_sizes[1] + 0.5) / (class_sizes.sum() + 1), parents, joint)


def _maximum_spanning_forest(gain: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of positive gains, using Prim."""
    parents = np.arange(len(gain))
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents
