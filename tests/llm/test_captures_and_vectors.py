"""Revisit resolution and near duplicates of embeddings, on small rows."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from airlake.llm import embedding_dedup
from airlake.llm.revisits import resolved_revisits

CAPTURES = "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, body string, page string"


def day(n: int) -> datetime:
    return datetime(2024, 1, n, 12)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "response", "http://www.A.org/x/?b=2&a=1", day(1), 200, {"ETag": '"1"', "Content-Length": "3", "Server": "s"}, "old", None),
        (2, "response", "https://a.org/x?a=1&b=2#top", day(3), 200, {"etag": 'W/"2"', "content-length": "3"}, "new", None),
        (3, "response", "https://a.org/x?a=1&b=2", day(4), 500, None, "error", None),
        (10, "revisit", "https://a.org/x?a=1&b=2&utm_source=f", day(2), 304, {"ETAG": '"1"', "Content-Length": "0", "Age": "5"}, None, None),
        (11, "revisit", "https://a.org/x?a=1&b=2", day(5), 304, {"ETag": '"2"'}, None, None),
        (12, "revisit", "https://a.org/x?a=1&b=2", day(6), 304, {"ETag": '"3"'}, None, None),
        (13, "revisit", "https://a.org/x?a=1&b=2", day(1), 304, None, None, None),
        (14, "revisit", None, None, None, None, None, None),
    ]
    got = {r.record_id: r for r in resolved_revisits(spark.createDataFrame(rows, CAPTURES)).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in got.items()} == {
        10: ("resolved", 1, "old"),
        11: ("resolved", 2, "new"),
        12: ("changed", 2, None),
        13: ("no response", None, None),
        14: ("no response", None, None),
    }
    assert got[10].headers == {"etag": '"1"', "content-length": "3", "server": "s", "age": "5"}
    assert resolved_revisits(spark.createDataFrame([], CAPTURES)).count() == 0


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK_ROWS, 20])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.standard_normal((40, 48)), 5, axis=0)
    vectors = np.concatenate([centres + 0.15 * rng.standard_normal(centres.shape), centres[:1].repeat(4, axis=0)])
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None, 1.0], [1.0, 2.0]]
    rows = [(i, x, 1) for i, x in enumerate([*vectors.tolist(), *odd])]
    got = sorted(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    assert [r.n_links for r in got] == [*want.tolist(), *[0] * len(odd)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_repeated_captures_give_one_row_each(spark):
    """Two equal responses and two equal revisits; pages that differ in ``ref`` stay apart, escapes don't matter."""
    rows = [
        (1, "response", "https://a.org/x?ref=dev", day(1), 200, None, "dev", None),
        (2, "response", "https://a.org/x?ref=m%61in%c3%a4", day(1), 200, None, "main", None),
        (3, "revisit", "https://a.org/x?ref=main%C3%A4", day(2), 304, None, None, None),
    ]
    got = resolved_revisits(spark.createDataFrame([*rows, *rows], CAPTURES)).collect()
    assert [(r.record_id, r.response_id, r.body) for r in got] == [(3, 2, "main")] * 2


def test_repeated_vectors_give_one_row_each(spark):
    """Components equal those that a plain search over all pairs finds."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((30, 32)), 4, axis=0)
    vectors += 0.25 * rng.standard_normal(vectors.shape)
    rows = [(i, x) for i, x in enumerate(vectors.tolist())]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame([*rows, rows[7], rows[7], (None, rows[0][1])], "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked, component = unit @ unit.T >= 0.9, list(range(len(vectors)))
    for _ in component:
        component = [min(component[j] for j in np.flatnonzero(linked[i])) for i in range(len(vectors))]
    assert sorted((r.vec_id, r.component_id) for r in got if r.vec_id is not None) == sorted([*enumerate(component), (7, component[7]), (7, component[7])])
    assert len(got) == len(vectors) + 3 and next(r.n_links for r in got if r.vec_id == 7) >= 2
