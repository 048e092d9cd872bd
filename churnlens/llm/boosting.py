"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

Trees are complete binary trees of fixed depth, so a forest is three arrays:
the feature and threshold of every inner node and the value of every leaf.
Scoring walks all rows through a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` are (trees, 2**depth - 1); ``leaf`` is (trees, 2**depth)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds per row of ``x``."""
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        out = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 64, smoothing: float = 5.0) -> Forest:
    """Boosts logistic loss by second-order steps over binned features.

    ``monotone`` has +1, -1 or 0 per feature: the score may only rise, only
    fall, or move freely with it.  A split that breaks its sign is not
    taken, and the children's values stay on their side of the middle
    between them, which keeps deeper splits from breaking it either.
    """
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf)
    leaves, margin = np.zeros((trees, inner + 1)), np.full(len(x), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            here = np.flatnonzero(node == at)
            best = _best_split(binned[here], gradient[here], weight[here], edges, monotone, smoothing, low, high)
            right = np.zeros(len(here), bool)
            if best:
                _, j, cut, left_value, right_value = best
                features[t, at], thresholds[t, at] = j, edges[j][cut]
                right = binned[here, j] > cut
                middle = (left_value + right_value) / 2
                if monotone[j] > 0:
                    bounds[2 * at + 1], bounds[2 * at + 2] = (low, middle), (middle, high)
                elif monotone[j] < 0:
                    bounds[2 * at + 1], bounds[2 * at + 2] = (middle, high), (low, middle)
            node[here] = 2 * at + 1 + right
        for k in range(inner + 1):
            here = node == inner + k
            value = gradient[here].sum() / (weight[here].sum() + smoothing)
            leaves[t, k] = rate * np.clip(value, *bounds[inner + k])
        margin += leaves[t][node - inner]
    return Forest(base, features, thresholds, leaves)


def _best_split(binned, gradient, weight, edges, monotone, smoothing, low, high):
    """(gain, feature, cut, left value, right value) of the best allowed split, or None."""
    best = None
    total_g, total_w = gradient.sum(), weight.sum()
    for j, edge in enumerate(edges):
        if not len(edge) or not len(binned):
            continue
        g = np.cumsum(np.bincount(binned[:, j], gradient, len(edge) + 1))[:-1]
        w = np.cumsum(np.bincount(binned[:, j], weight, len(edge) + 1))[:-1]
        left = np.clip(g / (w + smoothing), low, high)
        right = np.clip((total_g - g) / (total_w - w + smoothing), low, high)
        gain = left * g + right * (total_g - g) - (left**2 * (w + smoothing) + right**2 * (total_w - w + smoothing)) / 2
        gain = np.where(monotone[j] * (right - left) < 0, -np.inf, gain)
        cut = int(np.argmax(gain))
        if gain[cut] > max(best[0] if best else 0, total_g**2 / (total_w + smoothing) / 2 + 1e-6):
            best = gain[cut], j, cut, left[cut], right[cut]
    return best
