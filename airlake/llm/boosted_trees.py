"""Gradient-boosted trees over histograms, for binary labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node, ``value`` a
    column per leaf. A row goes right where its feature exceeds the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The sum of the values of the leaves that each row reaches; all rows walk down one tree together."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def mean(self, rows: np.ndarray) -> np.ndarray:
        """The mean value of the leaves that each row reaches."""
        return self.leaves(rows) / len(self.feature)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, if the leaves add up to its log odds."""
        return 1 / (1 + np.exp(-self.base - self.leaves(rows)))


def quantile_bins(rows: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of every feature at its quantiles (a column each), and the bins of all values (a row each)."""
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    return cuts, np.stack([np.searchsorted(cuts[:, j], rows[:, j]) for j in range(rows.shape[1])])


def grow_tree(rows: np.ndarray, cuts: np.ndarray, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, penalty: float, seen: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of full depth: its features, its thresholds, and the leaf of every row.

    Each node is cut where the squared sums of ``slope`` over the sums of ``curve`` gain most, found
    from histograms. ``seen`` names the features that each level may use.
    """
    bins = len(cuts) + 1
    feature, threshold = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    node = np.zeros(len(rows), np.int64)
    for level in range(depth):
        first, count = 2**level - 1, 2**level
        used = np.arange(len(binned)) if seen is None else seen[level]
        cell = (node - first) * bins
        sums = np.stack([[np.bincount(cell + binned[j], w, count * bins).reshape(count, bins) for w in (slope, curve)] for j in used])
        left = sums.cumsum(axis=3)[..., :-1]
        total = sums.sum(axis=3, keepdims=True)
        gain = sum(side[:, 0] ** 2 / (side[:, 1] + penalty) for side in (left, total - left))
        best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(axis=1)
        feature[first : first + count] = used[best // (bins - 1)]
        threshold[first : first + count] = cuts[best % (bins - 1), used[best // (bins - 1)]]
        node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
    return feature, threshold, node - len(feature)


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, penalty: float = 5.0) -> Forest:
    """Trees of a fixed depth, each fitted to the gradient of the log loss that the earlier ones leave.

    Features are cut into ``bins`` by quantiles. ``penalty`` is added to the curvature of every
    node and shrinks the values of small leaves. Without rows the forest says 0.5 for everything;
    with one label only it stays near that label.
    """
    n = len(rows)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    base = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    if not n:
        return Forest(feature, threshold, value, base)
    cuts, binned = quantile_bins(rows, bins)
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        feature[t], threshold[t], leaf = grow_tree(rows, cuts, binned, slope, curve, depth, penalty)
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += value[t, leaf]
    return Forest(feature, threshold, value, base)
