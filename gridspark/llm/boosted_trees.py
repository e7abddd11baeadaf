"""Gradient-boosted trees for two classes, small enough to send to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: for each, the feature and the limit at every inner node, and the values of its leaves."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the second class for each row."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 100, depth: int = 5, rate: float = 0.25, bins: int = 32, least: float = 1.0,
        seen: float = 1 / 3, seed: int = 0) -> Trees:
    """Fit trees one after another to the gradient of the logistic loss, with the best of ``bins`` limits for each feature.

    Each tree looks at the share ``seen`` of all features, drawn anew.  ``least`` is added to the curvature of every leaf and keeps small ones near zero.
    """
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(np.unique(c), x, "left") for c, x in zip(cuts, rows.T)])  # x > limit k exactly if its bin is above k
    limits = [np.append(np.unique(c), np.inf) for c in cuts]
    draw = np.random.default_rng(seed)
    start = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    score, inner, found = np.full(len(rows), start), 2 ** depth - 1, []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        features, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        drawn = draw.choice(len(binned), max(1, round(seen * len(binned))), replace=False)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            chosen = np.zeros(width, np.int64)
            for f in drawn:
                key = (node - first) * bins + binned[f]
                g, h = (np.cumsum(np.bincount(key, x, width * bins).reshape(width, bins), 1) for x in (slope, bend))
                gain = g ** 2 / (h + least) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + least) - g[:, -1:] ** 2 / (h[:, -1:] + least)
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for n in np.flatnonzero(top > best):
                    best[n], chosen[n], features[first + n], limit[first + n] = top[n], at[n], f, limits[f][min(at[n], len(limits[f]) - 1)]
            split = node - first
            right = np.isfinite(limit[node]) & (binned[features[node], np.arange(len(rows))] > chosen[split])
            node = 2 * node + 1 + right
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaves = rate * g / (h + least)
        score += leaves[node - inner]
        found.append((features, limit, leaves))
    return Trees(start, *map(np.stack, zip(*found)))
