"""Gradient-boosted regression trees for a few thousand labelled rows.

Logistic loss with second-order leaf values, small numpy arrays only. A fitted
model is a plain tuple of arrays, cheap to send to executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """``feature[t, n]`` and ``cut[t, n]`` split node n of tree t; ``leaf[t, k]`` holds its leaves."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3,
        ridge: float = 1.0) -> Trees:
    """Boosted trees for labels ``y`` (0 or 1). Equal inputs give equal models."""
    n, width = x.shape
    cuts = [np.unique(x[:, f])[:-1] for f in range(width)]
    feature = np.zeros((trees, 2**depth - 1), np.int32)
    cut = np.full((trees, 2**depth - 1), np.inf)
    leaf = np.zeros((trees, 2**depth))
    margin = np.zeros(n)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            for k in range(2**level - 1, 2 ** (level + 1) - 1):
                at = np.flatnonzero(node == k)
                best, total = 1e-6, slope[at].sum() ** 2 / (bend[at].sum() + ridge)
                for f in range(width):
                    for c in cuts[f]:
                        right = x[at, f] > c
                        g, h = slope[at][right].sum(), bend[at][right].sum()
                        gain = (g**2 / (h + ridge) + (slope[at].sum() - g) ** 2
                                / (bend[at].sum() - h + ridge) - total)
                        if gain > best:
                            best, feature[t, k], cut[t, k] = gain, f, c
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > cut[t, node])
        node -= 2**depth - 1
        for k in range(2**depth):
            at = node == k
            leaf[t, k] = rate * slope[at].sum() / (bend[at].sum() + ridge)
        margin += leaf[t, node]
    return Trees(feature, cut, leaf)


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of ``x``."""
    margin, rows = np.zeros(len(x)), np.arange(len(x))
    inner = model.feature.shape[1]
    for feature, cut, leaf in zip(*model, strict=True):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        margin += leaf[node - inner]
    return 1 / (1 + np.exp(-margin))


def threshold(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """Lowest score from which at least ``precision`` of held-out rows have label 1.

    It lies half-way to the next lower score, so it favours neither side.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last = np.r_[np.diff(scores[order]) != 0, True]
    good = np.flatnonzero((right >= precision) & last)
    if not len(good):
        return float("inf")
    ranked = np.r_[scores[order], 0.0]
    return float(ranked[good[-1]] + ranked[good[-1] + 1]) / 2
