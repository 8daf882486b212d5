"""Histogram gradient-boosted trees for a yes-or-no label, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees as flat arrays: row = tree, column = node, root first.

    Node ``i`` leads to ``2 i + 1``, or to ``2 i + 2`` if its feature is above
    the limit.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        score, rows = np.full(len(values), self.start), np.arange(len(values))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(values), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (values[rows, features[node]] > limits[node])
            score += leaves[node - len(features)]
        return 1 / (1 + np.exp(-score))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_rows: int = 10, smoothing: float = 1.0) -> Trees:
    """Boost trees on the logistic loss. Deterministic; a single class gives its rate."""
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, values.shape[1]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(1)
            for column in values.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, values.T)], axis=1)
    cells = binned + np.arange(width) * bins
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, score = np.zeros((trees, inner + 1)), np.full(len(labels), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, number = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            g, h, n = (np.bincount(at, np.repeat(x, width), number * width * bins)
                       .reshape(number, width, bins).cumsum(axis=2) for x in (gradient, weight, np.ones(len(labels))))
            part = lambda g, h: g**2 / (h + smoothing)
            gain = part(g, h) + part(g[..., -1:] - g, h[..., -1:] - h) - part(g[..., -1:], h[..., -1:])
            gain[(n < least_rows) | (n[..., -1:] - n < least_rows)] = 0
            best = gain.reshape(number, -1).argmax(axis=1)
            for i, b in enumerate(best):
                if gain[i].flat[b] > 1e-9:
                    features[tree, first + i], cut = divmod(int(b), bins)
                    limits[tree, first + i] = cuts[features[tree, first + i]][cut]
            node = 2 * node + 1 + (values[np.arange(len(node)), features[tree, node]] > limits[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        leaves[tree] = rate * g / (h + smoothing)
        score += leaves[tree, leaf]
    return Trees(features, limits, leaves, start)
