"""Gradient-boosted decision trees for yes-or-no labels, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete trees of one depth: a feature and threshold per inner node, a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.3, smooth: float = 1.0,
              share: float = 0.5) -> Trees:
    """Fit on features ``x`` and labels ``y`` (0 or 1) by Newton steps on the logistic loss.

    Every tree chooses among a random ``share`` of the features.
    """
    rng = np.random.default_rng(0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)]
    inner, width = 2 ** depth - 1, x.shape[1]
    log_odds, trees = np.zeros(len(x)), []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-log_odds))
        slope, bend = y - chance, chance * (1 - chance)
        tried = np.flatnonzero(rng.random(width) < share)
        node, feature, threshold = np.zeros(len(x), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            sums, own = np.zeros((2, width, count, BINS)), (node - first) * BINS
            for f in tried:
                cell = own + binned[f]
                for s, weights in enumerate((slope, bend)):
                    sums[s, f] = np.bincount(cell, weights, count * BINS).reshape(count, BINS)
            low = sums.cumsum(axis=3)
            (g, h), (g_all, h_all) = low, low[..., -1:]
            gain = g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all ** 2 / (h_all + smooth)
            for i in range(count):
                f, b = np.unravel_index(gain[:, i].argmax(), gain[:, i].shape)
                if gain[f, i, b] > 1e-6 and b < len(edges[f]):
                    feature[first + i], threshold[first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        log_odds += value[leaf]
        trees.append((feature, threshold, value))
    return Trees(*(np.array(part) for part in zip(*trees)))
