"""A small random forest stored in flat arrays, so it can be serialized with a task and score a batch at once."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """A random forest binary classifier with one array element per node.

    Node ``i`` routes a row to ``child[i]``, or to ``child[i] + 1`` if its ``feature`` value exceeds the split
    threshold ``limit``. The first ``trees`` nodes are the roots. A leaf is its own child and has an infinite threshold.
    """

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    share: np.ndarray
    trees: int
    depth: int

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        seed: int,
    ) -> RandomForest:
        """Train each tree on a bootstrap sample, considering a random subset of the features at each split."""
        rng = np.random.default_rng(seed)
        max_features = math.isqrt(samples.shape[1]) + 1
        queue = [
            (rng.integers(len(samples), size=len(samples)), 0) for _ in range(n_trees)
        ]
        nodes = []
        for node_id, (indices, node_depth) in enumerate(queue):
            positive_rate = labels[indices].mean()
            split = None
            if node_depth < max_depth and 0 < positive_rate < 1:
                non_constant = np.flatnonzero(np.ptp(samples[indices], axis=0))
                split = _find_best_split(
                    samples[indices],
                    labels[indices],
                    rng.permutation(non_constant)[:max_features],
                )
            if split is None:
                nodes.append((0, np.inf, node_id, positive_rate))
            else:
                is_right = samples[indices, split[0]] > split[1]
                nodes.append((*split, len(queue), positive_rate))
                queue += [
                    (indices[~is_right], node_depth + 1),
                    (indices[is_right], node_depth + 1),
                ]
        return cls(*map(np.array, zip(*nodes)), n_trees, max_depth)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.tile(np.arange(self.trees), (len(samples), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(samples, self.feature[nodes], axis=1)
                > self.limit[nodes]
            )
        return self.share[nodes].mean(axis=1)


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray, features: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize Gini impurity, or None if ``features`` is empty."""
    if len(features) == 0:
        return None
    order = np.argsort(samples[:, features], axis=0)
    values = np.take_along_axis(samples[:, features], order, axis=0)
    n_left = np.arange(1, len(samples))[:, None]
    left_positives = labels[order].cumsum(axis=0)[:-1]
    purity = left_positives**2 / n_left + (labels.sum() - left_positives) ** 2 / (
        len(samples) - n_left
    )
    split_idx, feature_idx = np.unravel_index(
        np.where(values[:-1] < values[1:], purity, -1).argmax(), purity.shape
    )
    return features[feature_idx], values[split_idx : split_idx + 2, feature_idx].mean()
