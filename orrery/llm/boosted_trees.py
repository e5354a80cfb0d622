"""Gradient-boosted decision trees, trained on a bounded sample and compiled to SQL for inference.

Each tree takes one Newton step on the logistic loss (Chen and Guestrin, "XGBoost: A Scalable Tree
Boosting System", 2016). Each row is weighted by its counts of positive and negative examples.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats.

    Rows whose ``feature`` value is at most ``limit`` go to ``low``, and the rest go to ``high``.
    """

    feature: int
    limit: int
    low: Split | float
    high: Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    bins: np.ndarray, thresholds: np.ndarray, grad_hess: np.ndarray, depth: int
) -> Split | float:
    """Greedily grow a tree from binned rows and the gradients and Hessians of their loss."""
    grad, hess = grad_hess.sum(axis=1)
    if depth:
        weights = (np.repeat(row, bins.shape[1]) for row in grad_hess)
        histograms = (
            np.bincount(bins.ravel(), row, thresholds.size).reshape(thresholds.shape)
            for row in weights
        )
        left_grad, left_hess = (histogram.cumsum(axis=1) for histogram in histograms)
        gains = left_grad**2 / (left_hess + L2_REGULARIZATION) - grad**2 / (
            hess + L2_REGULARIZATION
        )
        gains += (grad - left_grad) ** 2 / (hess - left_hess + L2_REGULARIZATION)
        if gains.max() > MIN_SPLIT_GAIN:
            best_bin = int(gains.round(9).argmax())
            feature = best_bin // thresholds.shape[1]
            masks = bins[:, feature] <= best_bin, bins[:, feature] > best_bin
            children = (
                _grow_tree(bins[mask], thresholds, grad_hess[:, mask], depth - 1)
                for mask in masks
            )
            return Split(feature, int(thresholds.flat[best_bin]), *children)
    return round(float(-LEARNING_RATE * grad / (hess + L2_REGULARIZATION)), 6)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    left = _tree_to_sql(tree.low, features_col)
    right = _tree_to_sql(tree.high, features_col)
    return f"CASE WHEN {features_col}[{tree.feature}] <= {tree.limit} THEN {left} ELSE {right} END"


class BoostedTrees:
    """A tree ensemble over integer ``features`` whose leaves sum to the positive-class log-odds."""

    def __init__(
        self,
        features: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        trees: int,
        depth: int,
    ):
        columns = [np.unique(column, return_inverse=True) for column in features.T]
        num_bins = max(len(values) for values, _ in columns)
        thresholds = np.array([np.resize(values, num_bins) for values, _ in columns])
        bins = np.stack(
            [ranks + i * num_bins for i, (_, ranks) in enumerate(columns)], axis=1
        )
        self.trees, margins = [], np.zeros(len(features))
        for _ in range(trees):
            probs = sigmoid(margins)
            grad_hess = np.stack(
                [totals * probs - positives, totals * probs * (1 - probs)]
            )
            self.trees.append(_grow_tree(bins, thresholds, grad_hess, depth))
            margins += _predict_tree(self.trees[-1], features)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def as_sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the margin from the array ``features_col``."""
        return " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> list[float]:
    """Fit the slope and intercept that calibrate held-out margins to log-odds (Platt, 1999)."""
    negatives = totals - positives
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(coefficients @ inputs)
        hessian = inputs * (totals * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (totals * probs - targets))
    return coefficients.round(6).tolist()
