"""Approximate summaries stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

import pytest

from airlake.plans import jobs
from airlake.plans import reference_sql as ref
from tests.helpers import data_dir, duck

SCALES = ["odd", "sf0.001", "sf0.01"]


def _by_key(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_percentiles_fall_in_the_allowed_rank_band(spark, scale):
    folder = data_dir(scale)
    got = _by_key([r.asDict() for r in jobs.approx_pm25_percentiles(spark, folder).collect()], ("city", "year"))
    want = duck(folder).execute(ref.APPROX_PM25_PERCENTILE_BOUNDS_SQL).df().to_dict("records")
    want = {(w["city"], int(w["year"])): w for w in want}
    assert set(got) == set(want)
    for key, g in got.items():
        w = want[key]
        assert g["n"] == w["n"]
        for q in ("p50", "p90", "p99"):
            assert w[f"{q}_lo"] <= g[q] <= w[f"{q}_hi"], (key, q, g[q], w[f"{q}_lo"], w[f"{q}_hi"])


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_stations_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = _by_key([r.asDict() for r in jobs.approx_distinct_stations(spark, folder).collect()], ("city", "year"))
    want = duck(folder).execute(ref.EXACT_DISTINCT_STATIONS_SQL).df().to_dict("records")
    want = {(w["city"], int(w["year"])): w for w in want}
    assert set(got) == set(want)
    for key, g in got.items():
        w = want[key]
        assert g["n_rows"] == w["n_rows"]
        assert abs(g["stations"] - w["stations"]) <= 0.05 * w["stations"]
