"""Nearest neighbours by inner product against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed
from airlake.llm.nearest_join import least_scores, nearest_neighbours, scaled_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, score long"


def scaled(spark, rows: list[tuple]):
    return checkpointed(scaled_vectors(spark.createDataFrame([(*r, None, "other", 1) for r in rows], SCHEMA).repartition(3)))


def expected(rows: list[tuple], step: int, k: int) -> list[tuple]:
    vectors = {}
    for i, x in rows:
        if x is not None and None not in x and np.isfinite(x).all():
            vectors[i] = [int(np.floor(256 * v)) for v in x]
    out = []
    for q, x in vectors.items():
        if q % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(3)
    centres = 3 * draw.standard_normal((9, 6))
    found = [(i, (centres[i % 9] + 0.05 * draw.standard_normal(6)).tolist()) for i in range(700)]
    found += [(i, centres[0].tolist()) for i in range(700, 1000)]  # a third of all vectors are equal
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [], [1.0, 2.0], [3e7] * 6]
    return [*found, *((1001 + 7 * i, x) for i, x in enumerate(odd)), found[0], found[14]]


def test_neighbours_equal_all_pairs(spark, rows):
    vectors = scaled(spark, rows)
    for cell_queries, block_rows in ((20, 150), (5_000, 5_000)):
        got = nearest_neighbours(vectors.where(F.col("vec_id") % 7 == 0), vectors, 5, cell_queries, block_rows)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, 7, 5)


def test_clusters_leave_out_most_data(rows):
    """A cell of queries needs only vectors that reach its least score."""
    pivots = np.eye(3)
    least = least_scores(pivots, np.full(3, 0.1), 10 * pivots, np.full(3, 0.5), np.array([9, 9, 9]), 5)
    assert (least > 7).all()
    assert (least_scores(pivots, np.full(3, 0.1), 10 * pivots, np.full(3, 0.5), np.array([1, 1, 1]), 5) == -np.inf).all()


def test_few_or_no_vectors(spark):
    assert nearest_neighbours(scaled(spark, []), scaled(spark, [])).count() == 0
    two = scaled(spark, [(0, [1.0]), (1, [2.0])])
    assert [tuple(r) for r in nearest_neighbours(two.where("vec_id = 0"), two).collect()] == [(0, 1, 1, 256 * 512)]
