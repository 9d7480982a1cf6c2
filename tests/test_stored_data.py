"""Jobs that keep tables: deliveries add up, stopped writes can be repeated, odd values survive."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airlake.functions.text import round_mean
from airlake.operators.bands import Bands
from airlake.plans import  jobs
from airlake.plans.jobs import _capped_sub_indices, _overall_index
from airlake.session import database
from airlake.sources import sinks
from tests.helpers import TABLES, data_dir

RESPONSES = "response_id long, batch_id long, source_url string, fetched_at timestamp, payload string"


def payload(pm25: object) -> str:
    return json.dumps({"station_id": "a1", "station": "A", "city": "B", "observed_at": "2024-03-05T10:00:00", "pollutants": {"pm25": pm25}})


def deliver(spark, folder: str, rows: list[tuple[int, int, str]]) -> None:
    full = [(i, batch, "u", datetime(2024, 3, 6), text) for i, batch, text in rows]
    spark.createDataFrame(full, RESPONSES).write.mode("overwrite").parquet(f"{folder}/api_responses.parquet")


def test_unfinished_write_is_no_table(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "_temporary" / "0" / "part-0.parquet").write_text("")
    assert not sinks.exists(spark, str(tmp_path))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path))
    assert sinks.exists(spark, str(tmp_path))


def test_means_of_huge_values(spark):
    rows = spark.createDataFrame([(2e12,), (1e12,)], "co double")
    assert rows.agg(round_mean("co", 1)).first()[0] == 1.5e12
    assert spark.createDataFrame([(0.1,), (0.2,)], "co double").agg(round_mean("co", 1)).first()[0] == pytest.approx(0.2)


def test_reading_above_the_top_band_is_the_worst(spark):
    names = ("pm25", "pm10", "no2", "so2", "o3", "co", "nh3", "pb")
    bounds = {f"{p}_{end}": float(n) for p in names for end, n in (("min", 0), ("max", 9))}
    rows = [{"aqi_category": f"c{i}", "aqi_min": 10 * i, "aqi_max": 10 * i + 9, **{k: v + 10 * i for k, v in bounds.items()}} for i in range(100)]
    bands = Bands.from_frame(spark.createDataFrame(rows))
    day = spark.createDataFrame([("a", "b", 5000.0, 1.0)], "city string, station string, pm25 double, pm10 double")
    day = day.withColumn("date", F.current_date()).withColumns({p: F.lit(2.0) for p in ("no2", "nh3", "so2", "co", "o3")})
    got = _overall_index(_capped_sub_indices(day, bands), bands).first()
    assert (got.aqi, got.dominant_pollutant, got.aqi_category) == (999.0, "pm25", "c99")


def scanned(df) -> set[str]:
    """The landed tables among the files that a result is read from."""
    return {t for t in TABLES for f in df.inputFiles() if f"{t}.parquet" in f}


def test_tables_have_names(spark):
    folder = data_dir("odd")
    names = database(spark, folder)
    index, monthly = jobs.build_silver_daily_index(spark, folder), jobs.build_gold_monthly(spark, folder)
    assert spark.table(f"{names}.daily_index").count() == index.count() > 0
    assert spark.table(f"{names}.monthly_index").count() == monthly.count() > 0
