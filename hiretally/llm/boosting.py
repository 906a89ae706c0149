"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(X), len(tree_indices)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(X, self.features[tree_indices, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.base + self.leaves[tree_indices, nodes - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains a ``Forest`` by Newton boosting on the log loss, with splits at quantile bin edges."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_hessian: float = 1.0

    def fit(self, X: np.ndarray, y: np.ndarray) -> Forest:
        """Fit a forest. It predicts 0.5 for empty training data, and roughly the smoothed prior for a single class."""
        base_margin = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        num_trees = self.trees if len(X) else 0
        num_internal = 2**self.depth - 1
        forest = Forest(
            base_margin,
            np.zeros((num_trees, num_internal), np.intp),
            np.zeros((num_trees, num_internal)),
            np.zeros((num_trees, num_internal + 1)),
        )
        if not num_trees:
            return forest
        bin_edges = np.quantile(
            X, np.arange(1, self.bins) / self.bins, axis=0, method="lower"
        ).T
        binned = np.stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, X.T)]
        )
        bin_edges = np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)
        margins = np.full(len(X), base_margin)
        for tree in range(num_trees):
            probs = sigmoid(margins)
            gradients, hessians = probs - y, probs * (1 - probs)
            nodes = np.zeros(len(X), np.intp)
            for level in range(self.depth):
                features, split_bins = self._best_splits(
                    binned, nodes, 2**level, gradients, hessians
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                (
                    forest.features[tree, level_slice],
                    forest.thresholds[tree, level_slice],
                ) = (features, bin_edges[features, split_bins])
                nodes = 2 * nodes + (
                    binned[features[nodes], np.arange(len(X))] > split_bins[nodes]
                )
            leaf_g, leaf_h = (
                np.bincount(nodes, weights, num_internal + 1)
                for weights in (gradients, hessians)
            )
            forest.leaves[tree] = -self.learning_rate * leaf_g / (leaf_h + self.l2)
            margins += forest.leaves[tree, nodes]
        return forest

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        flat_bins = binned + nodes * self.bins

        def compute_left_sums(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(indices, weights, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for indices in flat_bins
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return gradient**2 / (hessian + self.l2)

        left_g = compute_left_sums(gradients)
        left_h = compute_left_sums(hessians)
        total_g = left_g[..., -1:]
        total_h = left_h[..., -1:]
        gains = (
            score(left_g, left_h)
            + score(total_g - left_g, total_h - left_h)
            - score(total_g, total_h)
        )
        gains = np.where(
            np.minimum(left_h, total_h - left_h) >= self.min_hessian, gains, 0
        ).reshape(num_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)
