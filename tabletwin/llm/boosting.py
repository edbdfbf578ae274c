"""Lightweight gradient-boosted trees for scoring rows in the same pass as feature extraction."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Features are integers below this bound, so each value is its own histogram bin.
N_LEVELS = 64

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in 1-based heap order. Values above the split threshold go right."""

    split_features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the trees by Newton boosting on the log loss (Friedman, 2001)."""
        split_features, cuts = np.zeros((2, n_trees, 2**depth), np.int64)
        leaves = np.zeros((n_trees, 2**depth))
        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            grad_hess = labels - probabilities, probabilities * (1 - probabilities)
            nodes = np.ones(len(labels), np.int64)
            for width in 2 ** np.arange(depth):
                level = tree, slice(width, 2 * width)
                split_features[level], cuts[level] = _find_best_splits(
                    features, nodes - width, width, grad_hess
                )
                nodes = _route_to_children(
                    features, nodes, split_features[tree], cuts[tree]
                )
            gradient, hessian = (
                np.bincount(nodes - 2**depth, values, 2**depth) for values in grad_hess
            )
            leaves[tree] = learning_rate * gradient / (hessian + _LEAF_L2_PENALTY)
            margins += leaves[tree, nodes - 2**depth]
        return cls(split_features, cuts, leaves)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        total = np.zeros(len(features))
        n_leaves = self.leaves.shape[1]
        for split_features, cuts, leaves in zip(
            self.split_features, self.cuts, self.leaves
        ):
            nodes = np.ones(len(features), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = _route_to_children(features, nodes, split_features, cuts)
            total += leaves[nodes - n_leaves]
        return total


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > cuts[nodes]
    )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    n_features = features.shape[1]
    bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * N_LEVELS + features
    ).ravel()
    gradient, hessian = (
        np.bincount(bins, values.repeat(n_features), n_nodes * n_features * N_LEVELS)
        .reshape(n_nodes, n_features, N_LEVELS)
        .cumsum(axis=2)
        for values in grad_hess
    )
    left = gradient**2 / (hessian + _LEAF_L2_PENALTY)
    right = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + _LEAF_L2_PENALTY
    )
    return np.divmod((left + right).reshape(n_nodes, -1).argmax(axis=1), N_LEVELS)
