"""Gradient-boosted decision trees, trained on a small table and compiled to SQL for inference.

Each tree takes one Newton step on the logistic loss (Friedman, "Greedy Function Approximation",
2001). Features must be non-null integers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cabstand.llm.gradients import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature <= limit`` to ``low`` and others to ``high``."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with a linear calibration from raw margins to log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw margin, the sum of its leaf values across all trees."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        return sigmoid(self.slope * self.margins(features) + self.intercept)

    def sql(self, features: Sequence[str]) -> str:
        """Return the SQL equivalent of ``probabilities``, given one SQL expression per feature."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            predicted = sigmoid(design @ coefficients)
            hessian = design.T * (
                predicted * (1 - predicted)
            ) @ design + _L2_PENALTY * np.eye(2)
            coefficients -= np.linalg.solve(hessian, design.T @ (predicted - targets))
        return BoostedTrees(self.trees, *coefficients.tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit ``num_trees`` trees of depth at most ``max_depth`` to the binary (0/1) ``labels``."""
    binned_features = [np.unique(column, return_inverse=True) for column in features.T]
    margins, trees = np.zeros(len(labels)), []

    def grow_tree(rows: np.ndarray, depth_remaining: int) -> Split | float:
        predicted = sigmoid(margins[rows])
        gradients = predicted - labels[rows]
        hessians = predicted * (1 - predicted)
        grad_sum = gradients.sum()
        hess_sum = hessians.sum()
        best_split = None
        best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + _MIN_GAIN
        for feature, (values, bins) in enumerate(
            binned_features if depth_remaining and len(rows) else []
        ):
            left_grad = np.bincount(bins[rows], gradients).cumsum()
            left_hess = np.bincount(bins[rows], hessians).cumsum()
            gains = left_grad**2 / (left_hess + _L2_PENALTY)
            gains += (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
            if gains.max() > best_gain:
                best_split = (feature, int(values[gains.argmax()]))
                best_gain = gains.max()
        if best_split is None:
            return float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY))
        is_left = features[rows, best_split[0]] <= best_split[1]
        return Split(
            *best_split,
            grow_tree(rows[is_left], depth_remaining - 1),
            grow_tree(rows[~is_left], depth_remaining - 1),
        )

    for _ in range(num_trees):
        trees.append(grow_tree(np.arange(len(labels)), max_depth))
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.low, features)
    right_sql = _tree_to_sql(tree.high, features)
    return f"if({features[tree.feature]} <= {tree.limit}, {left_sql}, {right_sql})"
