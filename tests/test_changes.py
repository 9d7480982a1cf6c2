"""Changes, revisions, trends and refreshed tables on rows written by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from airlake.operators.changes import long_term_trend, medians, monthly_revisions, observation_changes
from airlake.plans.daily_index import SILVER_COLUMNS, Lakehouse
from airlake.plans.named_tables import BANDS, BRONZE, INDEX, SUMMARY, NamedTables
from airlake.sources import sinks
from airlake.sources.tables import API_POLLUTANTS, DAILY_READINGS
from tests.helpers import canonical_rows, data_dir

PARSED = "response_id long, batch_id long, station_id string, observed_at timestamp, fetched_at timestamp, " + ", ".join(f"{p} double" for p in API_POLLUTANTS)
HOUR = datetime(2024, 3, 5, 10)


def test_changes_name_what_differs(spark):
    """10 comes again (no row), is corrected, and is set back (two updates)."""
    versions = [(1, 10.0, None), (2, 10.0, None), (3, 12.0, None), (4, 10.0, None), (5, 10.0, 7.0)]
    rows = [(i, 1, "a", HOUR, HOUR + timedelta(hours=i), pm25, pm10, *[None] * 5) for i, pm25, pm10 in versions]
    rows.append((6, 1, "b", HOUR, HOUR, *[None] * 7))
    got = observation_changes(spark.createDataFrame(rows[::-1], PARSED)).orderBy("response_id").collect()
    assert [(r.response_id, r.change, r.changed) for r in got] == [
        (1, "insert", ["pm25"]), (3, "update", ["pm25"]), (4, "update", ["pm25"]), (5, "update", ["pm10"]), (6, "insert", []),
    ]


def daily_rows(spark, rows: list[tuple[str, str, str, str, datetime]]):
    """File, day, location and PM2.5 as landed; the other readings are empty."""
    full = [(f, d, loc, pm25, *[""] * 6, landed) for f, d, loc, pm25, landed in rows]
    return spark.createDataFrame(full, "source_file string, timestamp_text string, location string, " + ", ".join(f"{p} string" for p in DAILY_READINGS) + ", landed_at timestamp")


@pytest.fixture(scope="module")
def bands(spark):
    return Lakehouse(spark, data_dir("sf0.001")).bands


def test_revisions_compare_release_and_present(spark, bands):
    release = datetime(2024, 2, 2)
    rows = [("x_combined.csv", "05-01-2024", "X - A", "10", datetime(2024, 1, 6)), ("x_combined.csv", "05-01-2024", "X - A", "90", release)]
    rows.append(("x_combined.csv", "06-01-2024", "X - A", "10", release + timedelta(days=9)))
    got = monthly_revisions(daily_rows(spark, [*rows, rows[0]]), bands).first()
    assert (got.month_start, got.n_first, got.n_final) == (date(2024, 1, 1), 1, 2)
    assert got.revision == got.final_aqi - got.first_aqi > 0 and got.category_changed
    late = monthly_revisions(daily_rows(spark, rows[2:]), bands).first()
    assert (late.n_first, late.first_aqi, late.revision, late.category_changed) == (0, None, None, True)


def test_trend_compares_months_with_themselves(spark):
    rows = [("x", "a", date(y, 1, d), float(v)) for y, v in ((2020, 100), (2021, 110), (2022, 90)) for d in (1, 2)]
    rows += [("x", "short", date(2021, 2, 1), 500.0), ("y", None, date(2020, 1, 1), 1.0)]
    got = long_term_trend(spark.createDataFrame(rows, "city string, station string, date date, aqi_pm25 double")).collect()
    assert [tuple(r) for r in got] == [("x", 1, 3, 1, 2, -5.0)]


def test_medians_are_exact(spark):
    values = {"a": [1.0, 2.0], "b": [float(i * i % 997) for i in range(4001)], "c": [0.0] * 500 + [1.0] * 500, None: [3.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r.k: r.median for r in medians(rows, "k", "v").collect()}
    middle = sorted(values["b"])[2000]
    assert got == {"a": 1.5, "b": middle, "c": 0.5, None: 3.0}


def test_evolving_tables_show_new_columns_to_every_reader(spark, tmp_path):
    sinks.create(spark.createDataFrame([(1, 1.0)], "id long, pm25 double"), "evolving.rows", str(tmp_path))
    sinks.append_evolving(spark.createDataFrame([(2.0, 2)], "nh3 double, id long"), "evolving.rows")
    sinks.append_evolving(spark.createDataFrame([(3,)], "id long"), "evolving.rows")
    got = spark.sql("SELECT id, pm25, nh3 FROM evolving.rows ORDER BY id").collect()
    assert [tuple(r) for r in got] == [(1, 1.0, None), (2, None, 2.0), (3, None, None)]


def test_refresh_writes_only_what_new_rows_change(spark, tmp_path):
    """A late archive row changes one city; the tables then equal those built from everything."""
    f = Lakehouse(spark, data_dir("odd")).feeds
    feeds = {"daily": f.daily, "hourly": f.hourly, "archive": f.archive}
    city = F.col("source_file") == f.archive.agg(F.min("source_file")).first()[0]
    tables = NamedTables(spark, str(tmp_path / "steps"))
    assert all(tables.refresh(feeds | {"archive": f.archive.where(~city)}, f.bands, f.aliases, anew=True).values())
    written = {t for t, w in tables.refresh(feeds, f.bands, f.aliases).items() if w}
    assert written == {BRONZE["archive"], INDEX, SUMMARY}
    assert not any(tables.refresh(feeds, f.bands, f.aliases).values())
    names = (*BRONZE.values(), BANDS, INDEX, SUMMARY)
    rows = {t: canonical_rows(spark.table(t).select(*sorted(spark.table(t).columns)).toPandas()) for t in names}
    NamedTables(spark, str(tmp_path / "whole")).refresh(feeds, f.bands, f.aliases, anew=True)
    assert {t: canonical_rows(spark.table(t).select(*sorted(spark.table(t).columns)).toPandas()) for t in names} == rows
    assert set(SILVER_COLUMNS) == set(spark.table(INDEX).columns)
