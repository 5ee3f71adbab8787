"""Histogram gradient-boosted trees for two classes, and isotonic calibration, in NumPy.

Models are fitted on a bounded sample of labelled rows and applied inside Spark
tasks. Trees are complete and flattened into arrays, one row per tree: inner node
``i`` has the children ``2i + 1`` and ``2i + 2``, and a node that does not split sends
every row to the left. Prediction walks all rows down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves
    base: float

    def decide(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner] if len(node) else 0
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.decide(x), -30, 30)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    min_weight: float = 2.0, shrink: float = 1.0,
) -> Trees:
    """Newton boosting of the logistic loss over quantile bins. With one class only, a constant."""
    rows, features = x.shape
    share = (y.sum() + 0.5) / (rows + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    if rows == 0 or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # features x bins - 1
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(features)], axis=1)
    score = np.full(rows, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * features + np.arange(features)) * bins + binned).ravel()
            size = width * features * bins
            g = np.bincount(cell, np.repeat(gradient, features), size).reshape(width, features, bins).cumsum(2)
            h = np.bincount(cell, np.repeat(weight, features), size).reshape(width, features, bins).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + shrink) + (g_all - g) ** 2 / (h_all - h + shrink) - g_all**2 / (h_all + shrink)
            gain[(h < min_weight) | (h_all - h < min_weight)] = 0
            best = gain[:, :, :-1].reshape(width, -1)
            at = best.argmax(1)
            splits = best[np.arange(width), at] > 1e-6
            feature, edge = at // (bins - 1), at % (bins - 1)
            model.feature[t, first : first + width] = feature
            model.threshold[t, first : first + width] = np.where(splits, edges[feature, edge], np.inf)
            node = 2 * node + 1 + (x[np.arange(rows), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        model.value[t] = rate * g / (h + shrink)
        score += model.value[t, leaf]
    return model


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the best non-decreasing map from scores to the share of class 1 (pool adjacent violators).

    Apply it with ``np.interp``. One made-up row of either class keeps the ends off 0 and 1."""
    blocks: list[list[float]] = []  # mean, weight, first score, last score
    order = np.argsort(score, kind="stable")
    scores = np.concatenate([[0.0], score[order], [1.0]])
    for s, label in zip(scores, np.concatenate([[0.0], y[order], [1.0]]), strict=True):
        blocks.append([float(label), 1.0, float(s), float(s)])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            mean, weight, _, last = blocks.pop()
            top = blocks[-1]
            top[0] = (top[0] * top[1] + mean * weight) / (top[1] + weight)
            top[1], top[3] = top[1] + weight, last
    knots = [(s, mean) for mean, _, first, last in blocks for s in (first, last)]
    return np.array([s for s, _ in knots]), np.array([mean for _, mean in knots])
