"""Small models that are fitted on a bounded sample and applied as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, lit

from ferryline.llm.expressions import nested_literal


@dataclass(frozen=True)
class PlattCalibrator:
    """Calibrates a raw score to a probability with a logistic function (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
        """Fit with Newton's method. Labels are smoothed by one example per class, so separable data converges."""
        num_positives = labels.sum()
        num_negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        inputs, weights = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

        def log_loss(candidate: np.ndarray) -> float:
            return (
                np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
            ).sum()

        for _ in range(50):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            if np.abs(step).max() < 1e-6:
                break
            weights = min(
                (weights + step / 4**exponent for exponent in range(5)), key=log_loss
            )
        return cls(*weights.round(6).tolist())

    def of_array(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * scores + self.intercept)

    def of_column(self, score: Column) -> Column:
        return 1 / (1 + exp(-(score * self.slope + self.intercept)))


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Gradient-boosted trees with log loss over small non-negative integer features (Friedman, 2001).

    Each tree is a complete binary tree stored in arrays: node ``n`` routes a row to ``2n + 2`` if its
    value of ``features[n]`` exceeds the threshold ``cuts[n]``, and to ``2n + 1`` otherwise.
    """

    depth: int
    trees: tuple[dict[str, list], ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> GradientBoostedTrees:
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            features, thresholds, node_ids = [], [], np.zeros(len(samples), int)
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    samples, node_ids, 2**level, residuals, hessians
                )
                node_ids = 2 * node_ids + (
                    samples[np.arange(len(samples)), feature[node_ids]]
                    > threshold[node_ids]
                )
                features = features + feature.tolist()
                thresholds = thresholds + threshold.tolist()
            residual_sum, hessian_sum = (
                np.bincount(node_ids, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            leaf_values = (learning_rate * residual_sum / (hessian_sum + 1)).round(5)
            margins += leaf_values[node_ids]
            fitted_trees.append(
                {
                    "features": features,
                    "cuts": thresholds,
                    "leaves": leaf_values.tolist(),
                }
            )
        return cls(depth, tuple(fitted_trees))

    def of_array(self, samples: np.ndarray) -> np.ndarray:
        """Predict the margin (log odds) of each sample."""
        margins = np.zeros(len(samples))
        for tree in self.trees:
            node_ids = np.zeros(len(samples), int)
            for _ in range(self.depth):
                values = samples[
                    np.arange(len(samples)), np.take(tree["features"], node_ids)
                ]
                node_ids = 2 * node_ids + 1 + (values > np.take(tree["cuts"], node_ids))
            margins += np.take(tree["leaves"], node_ids - (2**self.depth - 1))
        return margins

    def of_column(self, features: Column) -> Column:
        """Predict the margin of a feature array. The trees are embedded as a literal to keep the expression small."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node_id: Column, _: Column) -> Column:
                return (
                    2 * node_id
                    + 1
                    + (
                        features[tree["features"][node_id]] > tree["cuts"][node_id]
                    ).cast("int")
                )

            leaf_id = aggregate(array_repeat(lit(0), self.depth), lit(0), select_child)
            return tree["leaves"][leaf_id - (2**self.depth - 1)]

        ensemble = nested_literal(
            self.trees,
            "array<struct<features:array<int>, cuts:array<int>, leaves:array<double>>>",
        )
        return aggregate(
            ensemble, lit(0.0), lambda margin, tree: margin + predict_tree(tree)
        )


def _find_best_splits(
    samples: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node of a tree level."""
    shape = (num_nodes, samples.shape[1], samples.max(initial=0) + 1)
    bin_indices = (
        (node_ids[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + samples
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(bin_indices, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + 1) + (
        cum_residual[..., -1:] - cum_residual
    ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + 1)
    return np.unravel_index(gain.reshape(num_nodes, -1).argmax(axis=1), shape[1:])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
