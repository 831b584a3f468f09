"""Gradient-boosted decision trees for small tables of numbers."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TREES, DEPTH, RATE, LEAST_WEIGHT = 40, 3, 0.2, 3.0


@dataclass
class BoostedTrees:
    """Binary classifier. A tree of depth d holds 2**d - 1 splits in level order and 2**d leaf values."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for feature, cut, leaf in self.trees:
            out += leaf[_leaves(x, feature, cut)]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def _leaves(x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), int)
    for _ in range(int(np.log2(len(feature) + 1))):
        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
    return node - len(feature)


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """Feature and cut with the largest gain; an infinite cut if nothing is gained."""
    best, found = 1e-6, (0, np.inf)
    if len(x) == 0:
        return found
    whole = slope.sum() ** 2 / (curve.sum() + 1)
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        value, g, h = x[order, j], np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
        rest_g, rest_h = slope.sum() - g, curve.sum() - h
        gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - whole
        gain[(value[1:] == value[:-1]) | (np.minimum(h, rest_h) < LEAST_WEIGHT / 4)] = 0
        if len(gain) and gain.max() > best:
            i = int(gain.argmax())
            best, found = gain[i], (j, (value[i] + value[i + 1]) / 2)
    return found


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit to labels ``y`` of 0 and 1; each tree corrects the log-odds of those before it."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    total = np.full(len(x), model.start)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, cut, node = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf), np.zeros(len(x), int)
        for i in range(len(feature)):
            own = node == i
            feature[i], cut[i] = _best_split(x[own], slope[own], curve[own])
            node[own] = 2 * i + 1 + (x[own, feature[i]] > cut[i])
        leaf = node - len(feature)
        value = np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + 1) * RATE
        model.trees.append((feature, cut, value))
        total += value[leaf]
    return model
