"""Gradient-boosted trees on small integer features, fitted to a bounded dataset and scored as a SQL expression.

Splits and leaves follow Newton's method on the logistic loss (Friedman, "Greedy Function Approximation", 2001).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Feature values must be integers in [0, N_BINS).
N_BINS = 256

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that routes rows to ``low`` if their ``feature`` is at most ``limit``."""

    value: float = 0.0
    feature: int = 0
    limit: int = 0
    low: Self | None = None
    high: Self | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.low is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.limit
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features: str) -> str:
        """Return a SQL expression that evaluates the tree on the SQL array ``features``."""
        if self.low is None:
            return f"{self.value:.17e}"
        return f"if({features}[{self.feature}] <= {self.limit}, {self.low.sql(features)}, {self.high.sql(features)})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit an ensemble of trees whose predictions sum to the log odds of label 1."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        p = sigmoid(margins)
        derivatives = weights * np.array([labels - p, p * (1 - p)])
        trees.append(_grow_tree(features, derivatives, depth, learning_rate))
        margins += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray, derivatives: np.ndarray, depth: int, learning_rate: float
) -> Tree:
    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    totals = derivatives.sum(axis=1)
    n_features = features.shape[1]
    if depth:
        bin_ids = (features + N_BINS * np.arange(n_features)).ravel()
        histograms = [
            np.bincount(bin_ids, np.repeat(row, n_features), n_features * N_BINS)
            for row in derivatives
        ]
        low_sums = np.reshape(histograms, (2, n_features, N_BINS)).cumsum(axis=2)
        gains = (
            node_score(low_sums)
            + node_score(totals[:, None, None] - low_sums)
            - node_score(totals)
        )
        feature, threshold = divmod(int(gains.argmax()), N_BINS)
        if gains.max() > _MIN_GAIN:
            is_low = features[:, feature] <= threshold
            low = _grow_tree(
                features[is_low], derivatives[:, is_low], depth - 1, learning_rate
            )
            high = _grow_tree(
                features[~is_low], derivatives[:, ~is_low], depth - 1, learning_rate
            )
            return Tree(0.0, feature, threshold, low, high)
    return Tree(float(learning_rate * totals[0] / (totals[1] + _L2_PENALTY)))


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = weights @ labels
    n_negative = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.array([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        p = sigmoid(coefficients @ design_matrix)
        hessian = design_matrix * weights * p * (
            1 - p
        ) @ design_matrix.T + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix @ (weights * (targets - p))
        )
    return float(coefficients[0]), float(coefficients[1])
