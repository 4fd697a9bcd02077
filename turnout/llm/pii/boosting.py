"""Small gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression.

MLlib's trees score rows, not array elements, so using them would require shuffling every text to regroup its
spans.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from turnout.functions.expressions import let, literal

# Features are counts, so each value gets its own histogram bin; splits are evaluated between bins.
_NUM_BINS = 64
_LEAF_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Tree(NamedTuple):
    """A complete binary tree: node n routes a row to 2n + 2 if its feature exceeds ``cuts[n]``, else to 2n + 1."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        node = np.zeros(len(samples), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[np.arange(len(samples)), np.take(self.features, node)]
                    > np.take(self.cuts, node)
                )
            )
        return np.take(self.leaves, node - len(self.cuts))


def _grow_tree(
    samples: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, choosing splits from gradient and Hessian histograms."""
    num_samples, num_features = samples.shape
    node = np.zeros(num_samples, np.int64)
    features = []
    thresholds = []
    for level in range(depth):
        bin_idx = (
            (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
            + samples
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(
                bin_idx,
                np.repeat(values, num_features),
                2**level * num_features * _NUM_BINS,
            )
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + _LEAF_REGULARIZATION)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _LEAF_REGULARIZATION
        )
        feature, threshold = np.divmod(
            gains[..., :-1].reshape(2**level, -1).argmax(axis=1), _NUM_BINS - 1
        )
        node = 2 * node + (
            samples[np.arange(num_samples), feature[node]] > threshold[node]
        )
        features = features + feature.tolist()
        thresholds = thresholds + threshold.tolist()
    leaves = (
        -learning_rate
        * np.bincount(node, gradients, 2**depth)
        / (np.bincount(node, hessians, 2**depth) + _LEAF_REGULARIZATION)
    )
    return Tree(features, thresholds, leaves.tolist())


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to log odds."""

    trees: tuple[Tree, ...]
    depth: int

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Minimize logistic loss with Newton boosting. Features must be non-negative integers."""
        samples, margins, trees = (
            samples.clip(max=_NUM_BINS - 1),
            np.zeros(len(samples)),
            [],
        )
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    samples, probs - labels, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += trees[-1].predict(samples)
        return cls(tuple(trees), depth)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample."""
        return sum(tree.predict(samples) for tree in self.trees)

    def margin_sql(self, features_expr: str) -> str:
        """Build a SQL expression for the log odds of a feature array."""
        trees_json = literal(json.dumps([tree._asdict() for tree in self.trees]))
        trees = f"from_json({trees_json}, 'array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>')"
        child_idx = "2 * node + IF(inputs[tree.features[node]] > tree.cuts[node], 2, 1)"
        leaf_idx = f"aggregate(sequence(1, {self.depth}), 0, (node, level) -> {child_idx}) - {2**self.depth - 1}"
        return let(
            "inputs",
            features_expr,
            f"aggregate({trees}, 0D, (margin, tree) -> margin + tree.leaves[{leaf_idx}])",
        )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
