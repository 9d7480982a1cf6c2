"""Shared helpers of the test suite: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "daily_feed", "hourly_feed", "archive_feed", "api_responses",
    "aqi_bands", "band_ranges", "city_aliases",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<null>"
    if v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, (np.floating, float)):
        return format(float(v), ".9g")
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, bool | np.bool_):
        return str(bool(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    return str(v)


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)
    return cols, canonical_rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), canonical_rows(pdf)


def assert_same(df, con, sql: str, show: int = 5) -> None:
    """Asserts that a Spark result equals a DuckDB query as a multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        cs, cd = Counter(srows), Counter(drows)
        only_s = sorted((cs - cd).elements())[:show]
        only_d = sorted((cd - cs).elements())[:show]
        raise AssertionError(
            f"rows differ: spark {len(srows)} vs duckdb {len(drows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
