"""Gradient-boosted trees in numpy, with monotonic constraints.

Trees have a fixed depth and are stored as flat node arrays, so scoring many
rows takes one step per level for all trees together.  Fitting is meant for a
bounded sample: it bins every feature once and looks for splits in histograms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node arrays of shape (trees, nodes); node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees, nodes = self.feature.shape
        at = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees)[None, :], np.arange(len(rows))[:, None]
        for _ in range((nodes + 1).bit_length() - 2):
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-(self.base + self.value[tree, at].sum(axis=1))))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    shrink: float = 5.0,
) -> BoostedTrees:
    """Fit trees to 0/1 labels.

    ``monotone`` holds 1 for a feature along which the score may only rise, -1
    where it may only fall, 0 for others.  A split against its constraint is
    never taken, and the children of a constrained split are kept on their
    sides of the middle between them.  Without rows, or with one label only,
    every score is the smoothed share of label 1.
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    nodes = 2 ** (depth + 1) - 1
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)),
    )
    if not n or labels.min() == labels.max():
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    flat = binned + np.arange(width) * bins
    total = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = p - labels, p * (1 - p)
        at = np.zeros(n, np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        model.value[t, 0] = -gradient.sum() / (weight.sum() + shrink)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * width * bins + flat).ravel()
            shape = (size, width, bins)
            g = np.bincount(cell, np.repeat(gradient, width), size * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(weight, width), size * width * bins).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            bounds = low[first : first + size, None, None], high[first : first + size, None, None]
            left = np.clip(-g / (h + shrink), *bounds)
            right = np.clip(-(g_all - g) / (h_all - h + shrink), *bounds)
            gain = -(g * left + (h + shrink) * left**2 / 2) - ((g_all - g) * right + (h_all - h + shrink) * right**2 / 2)
            whole = np.clip(-g_all / (h_all + shrink), *bounds)
            gain += g_all * whole + (h_all + shrink) * whole**2 / 2
            gain[(h < 1) | (h_all - h < 1) | ((right - left) * monotone[None, :, None] < 0)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(size, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                node = first + k
                if gain[k, f, b] <= 1e-6:
                    model.value[t, 2 * node + 1] = model.value[t, node]
                    low[2 * node + 1], high[2 * node + 1] = low[node], high[node]
                    continue
                model.feature[t, node], model.threshold[t, node] = f, cuts[b, f]
                for child, v in ((2 * node + 1, left[k, f, b]), (2 * node + 2, right[k, f, b])):
                    model.value[t, child], low[child], high[child] = v, low[node], high[node]
                middle = (left[k, f, b] + right[k, f, b]) / 2
                if monotone[f]:
                    falling, rising = (2 * node + 2, 2 * node + 1) if monotone[f] < 0 else (2 * node + 1, 2 * node + 2)
                    high[falling], low[rising] = middle, middle
            at = 2 * at + 1 + (rows[np.arange(n), model.feature[t, at]] > model.threshold[t, at])
        model.value[t] *= rate
        total += model.value[t, at]
    return model
