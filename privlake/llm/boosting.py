"""Gradient-boosted trees on feature histograms, kept as flat arrays.

Training runs over a bounded sample that fits in memory; scoring walks all
trees for all rows of a batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth.  Node n has children 2n+1 and 2n+2;
    a row goes right if its feature exceeds the node's threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of features."""
        n_trees, n_inner = self.feature.shape
        if not n_trees or not len(rows):
            return np.full(len(rows), self.start)
        tree = np.arange(n_trees)
        at = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_inner.bit_length()):
            node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - n_inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost logistic loss.  Without rows of both classes, a constant."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    n, width = rows.shape
    edges = np.full((width, bins), np.inf)
    codes = np.empty((n, width), np.int64)
    for f in range(width):
        cuts = np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
        edges[f, :len(cuts)] = cuts
        codes[:, f] = np.searchsorted(cuts, rows[:, f]) + f * bins
    margin = np.full(n, start)
    kept = []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = chance - labels, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            here = 2 ** level
            cells = ((node - here + 1)[:, None] * (width * bins) + codes).ravel()
            left_slope, left_bend = (np.bincount(cells, np.repeat(x, width), here * width * bins)
                                     .reshape(here, width, bins).cumsum(axis=2) for x in (slope, bend))
            all_slope, all_bend = left_slope[:, :1, -1:], left_bend[:, :1, -1:]
            gain = (left_slope ** 2 / (left_bend + ridge)
                    + (all_slope - left_slope) ** 2 / (all_bend - left_bend + ridge)
                    - all_slope ** 2 / (all_bend + ridge)).reshape(here, -1)
            best = gain.argmax(axis=1)
            worth = gain[np.arange(here), best] > 1e-6
            at = np.arange(here - 1, 2 * here - 1)
            feature[at] = np.where(worth, best // bins, 0)
            threshold[at] = np.where(worth, edges.ravel()[best], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        slopes, bends = (np.bincount(node - inner, x, leaves) for x in (slope, bend))
        leaf = -rate * slopes / (bends + ridge)
        margin = margin + leaf[node - inner]
        kept.append((feature, threshold, leaf))
    return Trees(*(np.stack(x) for x in zip(*kept)), start)
