"""Estimates of cosines from one bit per dimension, with bounds on their error."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Standard errors that an estimate may be off; more happens about once in 15,000 pairs.
CONFIDENCE = 4.0
#: Rows that are compared with all others at a time.
TILE = 256


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def similar_pairs(vectors: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, in both orders, whose cosine is at least ``least``, by portions of the first.

    Each vector is rotated and kept as the signs of its components. The inner product of the signs
    with another rotated vector, divided by that with its own, is an unbiased estimate of the cosine.
    Pairs whose upper bound is below ``least`` are out; all others are computed in double precision.
    """
    n, d = vectors.shape
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(d)
    codes = np.where(turned > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(d))
    own = np.abs(turned).sum(axis=1) / np.sqrt(d)
    spread = np.sqrt(np.maximum(0, 1 - own**2)) / own * CONFIDENCE / np.sqrt(max(1, d - 1))
    limit = ((least - spread) * own).astype(np.float32)
    turned = turned.astype(np.float32)
    for start in range(0, n, TILE):
        a, b = np.nonzero(codes[start : start + TILE] @ turned.T >= limit[start : start + TILE, None])
        a += start
        a, b = a[a != b], b[a != b]
        close = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + 65536]], unit[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        yield a[close], b[close]
