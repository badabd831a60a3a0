"""Gradient-boosted trees that are trained on a bounded sample and compiled to a single SQL expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05
_MAX_SPLITS_PER_FEATURE = 31
_THRESHOLDS = np.arange(1, 20) / 20


class SplitNode(NamedTuple):
    """An internal node of a regression tree. Each child is another node or a leaf value."""

    feature: int
    cut: float
    at_most: SplitNode | float
    above: SplitNode | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[SplitNode | float]:
    """Fit boosted trees with logistic loss and one Newton step per leaf. Their outputs sum to the predicted log odds."""
    splits = [_find_split_candidates(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(splits, features.T)]
    )
    global_bins = bins + np.arange(len(splits)) * (_MAX_SPLITS_PER_FEATURE + 1)

    def build_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> SplitNode | float:
        def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
            n_bins = len(splits) * (_MAX_SPLITS_PER_FEATURE + 1)
            histogram = np.bincount(
                global_bins[rows].ravel(), np.repeat(values[rows], len(splits)), n_bins
            )
            return histogram.reshape(len(splits), -1).cumsum(axis=1)

        residual = residuals[rows].sum()
        hessian = hessians[rows].sum()
        if remaining_depth:
            left_residual = cumsum_by_bin(residuals)
            left_hessian = cumsum_by_bin(hessians)
            gains = (
                _leaf_gain(left_residual, left_hessian)
                + _leaf_gain(residual - left_residual, hessian - left_hessian)
                - _leaf_gain(residual, hessian)
            )
            feature, split_index = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_index] > _MIN_GAIN:
                is_left = bins[rows, feature] <= split_index
                children = (
                    build_tree(subset, residuals, hessians, remaining_depth - 1)
                    for subset in (rows[is_left], rows[~is_left])
                )
                return SplitNode(
                    int(feature), float(splits[feature][split_index]), *children
                )
        return float(_LEARNING_RATE * residual / (hessian + _L2_REGULARIZATION))

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(
            build_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), max_depth
            )
        )
        log_odds += predict_tree(trees[-1], features)
    return trees


def predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.cut
    return np.where(
        is_left,
        predict_tree(tree.at_most, features),
        predict_tree(tree.above, features),
    )


def tree_to_sql(tree: SplitNode | float, features: str) -> str:
    """Compile `tree` to the SQL equivalent of `predict_tree` over the array expression `features`."""
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    left_sql = tree_to_sql(tree.at_most, features)
    right_sql = tree_to_sql(tree.above, features)
    return f"IF({features}[{tree.feature}] <= {tree.cut!r}D, {left_sql}, {right_sql})"


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, returning the slope and intercept that map held-out log odds to calibrated probabilities.

    Targets are smoothed with one pseudocount per class, so the fit stays finite even for perfectly separable data.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack((log_odds, np.ones(len(labels))))
    # The second derivative of the logistic loss is at most 1/4, so every step decreases the loss.
    update_matrix = np.linalg.pinv(design.T @ design / 4) @ design.T
    coefs = np.zeros(2)
    while (
        np.abs(step := update_matrix @ (targets - sigmoid(design @ coefs))).max() > 1e-6
    ):
        coefs += step
    return float(coefs[0]), float(coefs[1])


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost decision threshold, where `false_negative_cost` is relative to one false positive.

    Ties are broken by distance to the optimal threshold for a perfectly calibrated model.
    """
    is_accepted = probs >= _THRESHOLDS[:, None]
    costs = (is_accepted & ~labels).sum(axis=1) + false_negative_cost * (
        ~is_accepted & labels
    ).sum(axis=1)
    return float(
        _THRESHOLDS[
            np.lexsort((np.abs(_THRESHOLDS - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _leaf_gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a leaf with the given residual and Hessian sums."""
    return residual**2 / (hessian + _L2_REGULARIZATION)


def _find_split_candidates(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, subsampled at evenly spaced quantiles if there are too many."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) <= _MAX_SPLITS_PER_FEATURE:
        return midpoints
    quantiles = np.quantile(
        values, np.linspace(0, 1, _MAX_SPLITS_PER_FEATURE, endpoint=False)
    )
    return np.unique(midpoints[np.searchsorted(midpoints[:-1], quantiles)])
