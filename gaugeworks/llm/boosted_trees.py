"""Gradient-boosted trees with monotonic constraints, stored as flat NumPy node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gaugeworks.llm.training import Examples, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``min_leaf_weight`` is a leaf's minimum sum of Hessians ``p * (1 - p)``."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0
    min_leaf_weight: float = 0.5
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row goes to a node's ``left`` child if its feature is at most the threshold, otherwise to
    ``left + 1``. A leaf has an infinite threshold and is its own left child, so traversal can be
    vectorized as ``depth`` steps over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class (a good document) for each feature row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    examples: Examples,
    directions: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees with logistic loss. If either class is missing, every probability is 0.5.

    Args:
        examples: The features and labels.
        directions: The monotonic constraint per feature: 1 for non-decreasing probability, -1 for
            non-increasing, and 0 for unconstrained.
        params: The boosting hyperparameters.
    """
    features, labels = examples
    has_both_classes = labels.any() and not labels.all()
    num_trees = params.trees * int(has_both_classes)
    nodes_per_tree = 2 ** (params.depth + 1) - 1
    forest = Forest(
        feature=np.zeros(num_trees * nodes_per_tree, np.int64),
        threshold=np.full(num_trees * nodes_per_tree, np.inf),
        left=np.arange(num_trees * nodes_per_tree),
        value=np.zeros(num_trees * nodes_per_tree),
        roots=np.arange(num_trees) * nodes_per_tree,
        depth=params.depth,
        prior=(
            float(np.log(labels.sum() / (~labels).sum())) if has_both_classes else 0.0
        ),
    )
    if has_both_classes:
        builder = _TreeBuilder(forest, features, np.asarray(directions), params)
        for root in forest.roots:
            builder.grow_tree(root, labels)
    return forest


class _TreeBuilder:
    """Populates a forest's arrays one tree at a time, using histograms of the binned features."""

    def __init__(
        self,
        forest: Forest,
        features: np.ndarray,
        directions: np.ndarray,
        params: BoostingParams,
    ):
        self.forest, self.features = forest, features
        self.directions = directions
        self.boosting = params
        self.binned = np.array([self._binned(column) for column in features.T])
        self.log_odds = np.full(len(features), forest.prior)

    def grow_tree(self, root: int, labels: np.ndarray) -> None:
        """Fit a tree to the residuals of the previous trees.

        A split on a constrained feature must satisfy its monotonic constraint. The midpoint of the
        child values then bounds all descendant leaves, which makes the whole tree monotonic.
        """
        forest = self.forest
        predicted = sigmoid(self.log_odds)
        grad_stats = np.array([labels - predicted, predicted * (1 - predicted)])
        stack = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while stack:
            offset, rows, low, high = stack.pop()
            node = root + offset
            node_stats = grad_stats[:, rows]
            split = offset < 2**forest.depth - 1 and self._best_split(
                rows, node_stats, low, high
            )
            if not split:
                value, _ = self._leaf(node_stats.sum(axis=1), low, high)
                forest.value[node] = self.boosting.learning_rate * value
                self.log_odds[rows] += forest.value[node]
                continue
            feature, left_mask, midpoint = split
            values = self.features[rows, feature]
            forest.feature[node], forest.left[node] = feature, root + 2 * offset + 1
            forest.threshold[node] = (
                values[left_mask].max() + values[~left_mask].min()
            ) / 2
            direction = self.directions[feature]
            bounds = [(low, high)] * 2
            if direction:
                bounds = [(low, midpoint), (midpoint, high)][::direction]
            stack.append((2 * offset + 1, rows[left_mask], *bounds[0]))
            stack.append((2 * offset + 2, rows[~left_mask], *bounds[1]))

    def _binned(self, column: np.ndarray) -> np.ndarray:
        """Bin a feature with quantile edges for dense regions and uniform edges for sparse ones."""
        steps = np.linspace(0, 1, self.boosting.bins // 2, endpoint=False)
        edges = np.union1d(
            np.quantile(column, steps), column.min() + steps * np.ptp(column)
        )
        return np.searchsorted(edges, column)

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, left-child mask and child value midpoint, or None."""
        binned = self.binned[:, rows]
        num_bins = self.boosting.bins
        histograms = [
            [np.bincount(column, stat, num_bins) for column in binned]
            for stat in grad_stats
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        left_value, left_gain = self._leaf(left, low, high)
        right_value, right_gain = self._leaf(right, low, high)
        is_monotonic = self.directions[:, None] * (right_value - left_value) >= 0
        has_min_weight = np.minimum(left[1], right[1]) >= self.boosting.min_leaf_weight
        gain = (left_gain + right_gain - self._leaf(total, low, high)[1]) * (
            is_monotonic & has_min_weight
        )
        best = feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= self.boosting.min_gain:
            return None
        return (
            feature,
            binned[feature] <= split_bin,
            (left_value[best] + right_value[best]) / 2,
        )

    def _leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        residual = sums[0]
        weight = sums[1] + self.boosting.ridge
        value = np.clip(residual / weight, low, high)
        return value, value * (residual - weight * value / 2)
