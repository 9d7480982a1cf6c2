"""A random forest for binary labels, in numpy."""

from __future__ import annotations

import numpy as np

from airlake.llm.boosted_trees import Forest, grow_tree, quantile_bins


def fit_random_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 8, bins: int = 32, seed: int = 3) -> Forest:
    """Trees on bootstrap samples, each level of which sees a random part of the features.

    The mean of the trees' leaves is the share of label 1, so ``Forest.mean`` gives a probability.
    Without rows every probability is 0.5.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.full((trees, inner + 1), 0.5), 0.0)
    if not n:
        return forest
    cuts, binned = quantile_bins(rows, bins)
    rng = np.random.default_rng(seed)
    for t in range(trees):
        weight = rng.multinomial(n, np.full(n, 1 / n)).astype(float)
        mean = (weight * labels).sum() / n
        seen = [rng.permutation(width)[: max(2, int(width**0.5) + 1)] for _ in range(depth)]
        forest.feature[t], forest.threshold[t], leaf = grow_tree(rows, cuts, binned, weight * (labels - mean), weight, depth, 1e-3, seen)
        held = np.bincount(leaf, weight, inner + 1)
        forest.value[t] = (np.bincount(leaf, weight * labels, inner + 1) + mean) / (held + 1)
    return forest
