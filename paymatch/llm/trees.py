"""Gradient-boosted trees with monotonic constraints, scored from flat arrays.

Trees are complete and of one depth, so a forest is three arrays: the feature
and border of each inner node and the value of each leaf. Scoring walks all
rows of a batch down one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``features`` and ``borders``: trees x inner nodes; ``leaves``: trees x leaves."""

    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Sum of the reached leaves for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, borders, leaves in zip(self.features, self.borders, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > borders[node])
            total += leaves[node - inner]
        return total


def fit_forest(x: np.ndarray, y: np.ndarray, directions: Sequence[int], trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: float = 1.0) -> Forest:
    """Fit log-odds of ``y`` (0 or 1).

    ``directions`` holds per feature 1 (never falls as the feature grows), -1
    (never rises) or 0 (free). A split against its feature's direction is
    refused, and both children keep to their side of the split's middle, so the
    constraint holds for the whole tree. ``least`` is the smallest sum of
    second derivatives in a child.
    """
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)), base)
    if not len(x):
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(x), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        parts = {0: (np.arange(len(x)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = parts.pop(node)
            left, right = (rows, low, high), (rows[:0], low, high)
            if found := _best_split(codes[rows], slope[rows], bend[rows], edges, directions, (low, high), ridge, least, bins):
                feature, code, a, b = found
                forest.features[tree, node], forest.borders[tree, node] = feature, edges[feature][code]
                goes = codes[rows, feature] <= code
                middle, turn = (a + b) / 2, directions[feature]
                left = (rows[goes], max(low, middle) if turn < 0 else low, min(high, middle) if turn > 0 else high)
                right = (rows[~goes], max(low, middle) if turn > 0 else low, min(high, middle) if turn < 0 else high)
            parts[2 * node + 1], parts[2 * node + 2] = left, right
        for leaf, (rows, low, high) in parts.items():
            if len(rows):
                value = rate * float(np.clip(slope[rows].sum() / (bend[rows].sum() + ridge), low, high))
                forest.leaves[tree, leaf - inner] = value
                score[rows] += value
    return forest


def _best_split(codes, slope, bend, edges, directions, bounds, ridge, least, bins):
    """The feature, bin and two child values with the largest gain, or None."""
    best, found = 1e-9, None
    whole_slope, whole_bend = slope.sum(), bend.sum()
    gain_of = lambda value, s, b: 2 * value * s - value ** 2 * (b + ridge)
    whole = gain_of(np.clip(whole_slope / (whole_bend + ridge), *bounds), whole_slope, whole_bend)
    for feature in range(codes.shape[1]):
        if not len(edges[feature]):
            continue
        s = np.bincount(codes[:, feature], slope, bins).cumsum()[:len(edges[feature])]
        b = np.bincount(codes[:, feature], bend, bins).cumsum()[:len(edges[feature])]
        left = np.clip(s / (b + ridge), *bounds)
        right = np.clip((whole_slope - s) / (whole_bend - b + ridge), *bounds)
        gain = gain_of(left, s, b) + gain_of(right, whole_slope - s, whole_bend - b) - whole
        allowed = (b >= least) & (whole_bend - b >= least) & (directions[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        code = int(gain.argmax())
        if gain[code] > best:
            best, found = gain[code], (feature, code, left[code], right[code])
    return found
