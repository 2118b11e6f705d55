"""Gradient-boosted trees on binned columns, in numpy.

Every tree is a full binary tree of fixed depth, stored in flat arrays: the children of node
``i`` are ``2 * i + 1`` and ``2 * i + 2``.  A batch of rows walks down all at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """``column`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf, ``start`` in log odds."""

    start: float
    column: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of columns."""
        depth = self.column.shape[1].bit_length()
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for column, threshold, value in zip(self.column, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, column[node]] > threshold[node])
            total += value[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, ridge: float = 5.0
) -> Trees:
    """Fit to 0/1 labels with the logistic loss.

    Columns are cut at quantiles into at most ``BINS`` bins.  Each level sums gradients per node,
    column and bin, and takes the cut with the best gain; without a gain all rows go left.
    """
    n, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, j], rows[:, j], "left") for j in range(width)], axis=1)
    place = binned + np.arange(width) * BINS
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(n, start)
    inner, leaves = 2**depth - 1, 2**depth
    out = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))

    def sums(node: np.ndarray, count: int, weight: np.ndarray) -> np.ndarray:
        cells = (node[:, None] * (width * BINS) + place).ravel()
        flat = np.bincount(cells, weights=np.repeat(weight, width), minlength=count * width * BINS)
        return flat.reshape(count, width, BINS).cumsum(axis=2)

    for t in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, bend = labels - guess, guess * (1 - guess)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count, first = 2**level, 2**level - 1
            g, h = sums(node, count, slope), sums(node, count, bend)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            column, cut = best // (BINS - 1), best % (BINS - 1)
            split = gain[np.arange(count), column, cut] > 1e-9
            out.column[t, first : first + count] = column
            out.threshold[t, first : first + count] = np.where(split, cuts[cut, column], np.inf)
            node = 2 * node + (split[node] & (binned[np.arange(n), column[node]] > cut[node]))
        g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
        out.value[t] = rate * g / (h + ridge)
        total += out.value[t][node]
    return out
