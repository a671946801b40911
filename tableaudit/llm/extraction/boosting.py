"""Histogram-based gradient-boosted trees for binary classification, fitted with second-order (Newton) steps."""

from dataclasses import dataclass

import numpy as np

N_TREES = 70
TREE_DEPTH = 6
LEARNING_RATE = 0.3
L2_PENALTY = 2.0
N_BINS = 32
# Approximate number of training examples sampled for each tree.
SAMPLES_PER_TREE = 15_000


@dataclass(frozen=True)
class Tree:
    """A full binary tree, stored as per-level arrays of split features and thresholds, plus the leaf values."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble. Feature matrices have shape (n_features, n_examples)."""

    trees: list[Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each example."""
        n_examples = features.shape[1]
        values = features.ravel()
        example_ids = np.arange(n_examples)
        scores = np.zeros(n_examples)
        for tree in self.trees:
            node_ids = np.zeros(n_examples, np.intp)
            for feature, threshold in zip(tree.features, tree.thresholds, strict=True):
                node_ids = 2 * node_ids + (
                    values[(feature * n_examples)[node_ids] + example_ids]
                    > threshold[node_ids]
                )
            scores += tree.leaves[node_ids]
        return scores


def fit_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit ``N_TREES`` trees sequentially, each to the logistic loss gradient of the current ensemble.

    Each tree is trained on a sample that favours examples with large gradients. Inverse probability weighting keeps
    the sums unbiased.
    """
    edges = np.quantile(features, np.linspace(0, 1, N_BINS), axis=1, method="lower").T
    binned = np.array(
        [
            row_edges.searchsorted(row)
            for row_edges, row in zip(edges, features, strict=True)
        ]
    )
    trees = []
    log_odds = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(N_TREES):
        prob = 1 / (1 + np.exp(-log_odds))
        residual = labels - prob
        hessian = prob * (1 - prob)
        sample_prob = np.minimum(
            1, SAMPLES_PER_TREE * np.abs(residual) / np.abs(residual).sum()
        )
        idx = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        trees.append(
            _grow_tree(
                binned[:, idx],
                edges,
                residual[idx] / sample_prob[idx],
                hessian[idx] / sample_prob[idx],
            )
        )
        log_odds += BoostedTrees(trees[-1:]).log_odds(features)
    return BoostedTrees(trees)


def _grow_tree(
    binned: np.ndarray, edges: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> Tree:
    """Grow a tree level by level, choosing the split with the highest gain at each node."""
    example_ids = np.arange(binned.shape[1])
    node_ids = np.zeros(binned.shape[1], np.intp)
    features, thresholds = [], []
    for level in range(TREE_DEPTH):
        node_bins = binned + node_ids * N_BINS
        left_residual, left_hessian = (
            _cumulative_histograms(node_bins, values, 1 << level)
            for values in (residual, hessian)
        )
        right_residual, right_hessian = (
            left[..., -1:] - left for left in (left_residual, left_hessian)
        )
        gain = left_residual**2 / (
            left_hessian + L2_PENALTY
        ) + right_residual**2 / (right_hessian + L2_PENALTY)
        feature, split_bin = np.divmod(
            gain.transpose(1, 0, 2).reshape(1 << level, -1).argmax(1), N_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node_ids = 2 * node_ids + (
            binned[feature[node_ids], example_ids] > split_bin[node_ids]
        )
    step = np.bincount(node_ids, residual, 1 << TREE_DEPTH) / (
        np.bincount(node_ids, hessian, 1 << TREE_DEPTH) + L2_PENALTY
    )
    return Tree(features, thresholds, LEARNING_RATE * step)


def _cumulative_histograms(
    node_bins: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, with shape (n_features, n_nodes, N_BINS)."""
    histograms = np.array(
        [np.bincount(row, values, n_nodes * N_BINS) for row in node_bins]
    )
    return histograms.reshape(len(node_bins), n_nodes, N_BINS).cumsum(axis=2)
