"""Histogram gradient-boosted trees in numpy, stored as flat arrays.

Every tree is a complete binary tree of one depth.  Node ``i`` has children
``2i + 1`` and ``2i + 2``, so a batch of rows walks all trees at once with a
few array look-ups per level and no recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray     # trees x inner nodes
    threshold: np.ndarray   # a row goes right if its value is above
    leaf: np.ndarray        # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        trees = np.arange(len(self.leaf))
        rows = np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), dtype=np.int32)
        for _ in range(int(np.log2(inner + 1))):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        logit = self.base + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-logit))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 2.0, least_weight: float = 1.0) -> Trees:
    """Fit by Newton steps on the logistic loss, splits chosen from binned values.

    Without rows, or with one class only, the model has a constant score.
    """
    inner, n = 2 ** depth - 1, len(y)
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), dtype=np.int32)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Trees(feature, threshold, leaf, base)

    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    column = np.arange(width) * bins
    logit = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (width * bins) + column + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(axis=2) for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                    - all_g ** 2 / (all_h + penalty))
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, cut in enumerate(best):
                f, b = divmod(int(cut), bins)
                if gain[i, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + i], threshold[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        side = node - inner
        leaf[t] = rate * np.bincount(side, slope, inner + 1) / (np.bincount(side, curve, inner + 1) + penalty)
        logit += leaf[t, side]
    return Trees(feature, threshold, leaf, base)
