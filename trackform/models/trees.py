"""Vectorised evaluation of one regression tree on one Arrow batch. This code runs on executors.

A batch is a matrix with one row per feature, one column per sample and no missing values.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Up to this tree size, evaluating every split for all samples is faster than per-sample traversal.
_MAX_SWEPT_NODES = 63


@dataclass(frozen=True)
class Tree:
    """A tree stored as parallel node arrays. Both ``children`` of a leaf point to the leaf itself.

    Values below a node's threshold go to its left child, all others to its right child.
    """

    number: int
    root: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        if self.depth and max(len(self.value), 2**self.depth) <= _MAX_SWEPT_NODES:
            return self.value.take(self._leaves(batch, self.root))
        n_samples = batch.shape[1]
        flat_batch = batch.ravel()
        sample_idx = np.arange(n_samples)
        row_offsets = self.feature * n_samples
        node = np.full(n_samples, self.root)
        for _ in range(self.depth):
            goes_right = flat_batch.take(
                row_offsets.take(node) + sample_idx
            ) >= self.threshold.take(node)
            node = self.children.take(2 * node + goes_right)
        return self.value.take(node)

    def _leaves(self, batch: np.ndarray, node: int) -> np.ndarray:
        """Return the index of the leaf each sample reaches from ``node``, using uint8 wraparound."""
        if self.children[node, 0] == node:
            return np.array([node], np.uint8)
        left, right = (self._leaves(batch, child) for child in self.children[node])
        return left + (batch[self.feature[node]] >= self.threshold[node]) * (
            right - left
        )

    def expected_value(self) -> float:
        """Return the tree's expected output: the cover-weighted mean of its leaf values."""
        return sum(
            value
            * np.prod([cover_fraction for _, _, cover_fraction in conditions.values()])
            for value, conditions in self._boxes()
        )

    def add_contributions(
        self, batch: np.ndarray, contributions: dict[int, np.ndarray]
    ) -> None:
        """Add each sample's exact Shapley values in place for the features in ``contributions``.

        Uses the path-dependent TreeSHAP formulation of Lundberg, Erion and Lee (2018). A leaf's
        contribution depends only on which of its path conditions a sample satisfies, so it is
        computed once per pattern of satisfied conditions.
        """
        for value, conditions in self._boxes():
            if contributions.keys().isdisjoint(conditions):
                continue
            low, high, cover_fraction = np.array(list(conditions.values())).T[
                :, :, None
            ]
            feature_values = batch[list(conditions)]
            satisfied = (low <= feature_values) & (feature_values < high)
            if 2 ** len(conditions) < batch.shape[1]:
                bit_masks = 1 << np.arange(len(conditions), dtype=np.int32)[:, None]
                pattern_idx = (satisfied * bit_masks).sum(axis=0)
                satisfied = (np.arange(2 ** len(conditions)) & bit_masks) > 0
            else:
                pattern_idx = np.arange(batch.shape[1])
            for feature, shap_values in zip(
                conditions,
                value * _leaf_shapley_values(satisfied, cover_fraction),
                strict=True,
            ):
                if feature in contributions:
                    contributions[feature] += shap_values.take(pattern_idx)

    def _boxes(self) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
        """Yield each leaf's value and the ``(low, high, cover_fraction)`` of each path feature."""
        stack = [(self.root, {})]
        while stack:
            node, conditions = stack.pop()
            left, right = self.children[node]
            if left == node:
                yield self.value[node], conditions
                continue
            feature = int(self.feature[node])
            threshold = self.threshold[node]
            low, high, cover_fraction = conditions.get(feature, (-np.inf, np.inf, 1.0))
            cover_fraction /= self.cover[left] + self.cover[right]
            stack.append(
                (
                    left,
                    conditions
                    | {
                        feature: (
                            low,
                            min(high, threshold),
                            cover_fraction * self.cover[left],
                        )
                    },
                )
            )
            stack.append(
                (
                    right,
                    conditions
                    | {
                        feature: (
                            max(low, threshold),
                            high,
                            cover_fraction * self.cover[right],
                        )
                    },
                )
            )


# Gauss-Legendre points on [0, 1] and their weights, keyed by number of points.
_QUADRATURE = {
    n_points: ((points + 1) / 2, weights / 2)
    for n_points in range(1, 33)
    for points, weights in [np.polynomial.legendre.leggauss(n_points)]
}


def _leaf_shapley_values(
    satisfied: np.ndarray, cover_fraction: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of reaching one leaf, per condition (rows) and pattern (columns).

    A known feature contributes the factor ``satisfied`` and an unknown one ``cover_fraction``.
    Shapley's weighted sum over subsets equals an integral over the probability t that a feature is
    known (Owen, 1972); the integrand is a polynomial, so the quadrature is exact.
    """
    points, weights = _QUADRATURE[(len(cover_fraction) + 1) // 2]
    delta = satisfied - cover_fraction
    factors = cover_fraction + points[:, None, None] * delta
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return delta * (weights[:, None, None] * leave_one_out_products).sum(axis=0)
