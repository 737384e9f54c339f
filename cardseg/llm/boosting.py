"""Gradient-boosted trees for a small table of features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 4
BINS = 32


class Trees(NamedTuple):
    """Complete trees: split ``i`` of a level leads to splits 2i and 2i + 1 of the next."""

    start: float
    features: np.ndarray  # trees x (2 ** DEPTH - 1)
    cuts: np.ndarray
    leaves: np.ndarray  # trees x 2 ** DEPTH

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(rows), dtype=np.int64)
            for level in range(DEPTH):
                split = (1 << level) - 1 + at
                at = 2 * at + (rows[every, features[split]] > cuts[split])
            total += leaves[at]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, rate: float = 0.3) -> Trees:
    """Fit trees to 0/1 labels by logistic loss. Without rows, the log odds are 0 everywhere."""
    splits = (1 << DEPTH) - 1
    model = Trees(0.0, np.zeros((trees, splits), np.int64), np.full((trees, splits), np.inf), np.zeros((trees, splits + 1)))
    if not len(rows):
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(np.unique(e), r) for e, r in zip(edges.T, rows.T)], axis=1)
    total = np.zeros(len(rows))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance) + 1e-9
        at = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-6)
            for f in range(rows.shape[1]):
                cell = at * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                where = gain.argmax(1)
                values = np.unique(edges[:, f])
                for node in np.flatnonzero((gain.max(1) > best) & (where < len(values))):
                    best[node] = gain[node, where[node]]
                    model.features[t, first + node], model.cuts[t, first + node] = f, values[where[node]]
            split = first + at
            at = 2 * at + (rows[np.arange(len(rows)), model.features[t, split]] > model.cuts[t, split])
        g, h = np.bincount(at, slope, splits + 1), np.bincount(at, curve, splits + 1)
        model.leaves[t] = rate * g / (h + 1)
        total += model.leaves[t][at]
    return model
