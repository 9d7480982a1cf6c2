"""Column expressions and the band lookup on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.functions.text import (
    clean_reading,
    display_number,
    hour_of,
    location_loc,
    location_station,
    month_label,
    name_from_file,
    parse_day,
    plain_number,
    signed_number,
)
from airlake.operators.bands import Bands, clean_breakpoints
from tests.helpers import data_dir, duck


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_number_accepts_only_unsigned_plain_decimals(spark):
    got = _one(spark, ["12", "30.5", ".5", "007"], plain_number)
    assert got == [12.0, 30.5, 0.5, 7.0]
    odd = ["NA", "None", "", None, "-5", "+5", "5.", "1e2", "1,200", "250+", " 5", "12\n"]
    assert _one(spark, odd, plain_number) == [None] * len(odd)


def test_clean_reading_rounds_half_up(spark):
    assert _one(spark, ["12", "30.5", ".5", "007", "2.5"], clean_reading) == [12.0, 31.0, 1.0, 7.0, 3.0]
    assert _one(spark, ["0.45", "1.25", "x"], lambda c: clean_reading(c, 1)) == [0.5, 1.3, None]


def test_signed_number_keeps_negatives_and_exponents(spark):
    got = _one(spark, ["-5", " 1e2 ", "+3.5", "NA", "1,2", "5+"], signed_number)
    assert got == [-5.0, 100.0, 3.5, None, None, None]


def test_parse_day_accepts_both_layouts_and_rejects_impossible_dates(spark):
    got = _one(
        spark,
        ["29-02-2024", "31-02-2020", "2024-03-05", "05-03-2024 13:45", "2024-03-05 07:00:00", "junk", None, "1-2-2020"],
        parse_day,
    )
    assert got == [
        dt.date(2024, 2, 29), None, dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None,
    ]


def test_hour_of_needs_a_date_and_a_time(spark):
    got = _one(spark, ["05-03-2024 13:45", "2024-03-05 07:00:00", "2024-03-05", "31-02-2020 10:00", "2024-03-05 25:00"], hour_of)
    assert got == [13, 7, None, None, None]


def test_location_parts(spark):
    texts = ["Alpha - North-2", "Alpha", "  alpha-NORTH  ", "Alpha - North - long note", None]
    assert _one(spark, texts, location_loc) == ["Alpha", "Alpha", "alpha", "Alpha", None]
    assert _one(spark, texts, location_station) == ["north", None, "north", "north", None]


def test_name_from_file_and_month_label(spark):
    got = _one(spark, ["Delhi_combined.csv", "delhi_hourly.csv"], lambda c: name_from_file(c, "_combined.csv"))
    assert got == ["delhi", None]
    assert _one(spark, [dt.date(2024, 2, 9)], month_label, "date") == ["02-2024"]


def test_display_number_has_two_decimals_and_separators(spark):
    assert _one(spark, [1234.5, 0.125, None], display_number, "double") == ["1,234.50", "0.13", None]


# Concentrations 0, 0.5, ..., 450: every band, the gaps between bands and values above the top band.
STEPS = [i / 2 for i in range(0, 901)]

BAND_LOOKUP_SQL = """
WITH c AS (SELECT CAST(i AS DOUBLE) / 2 AS pm25 FROM range(0, 901) t(i)),
b AS (SELECT aqi_category, aqi_min, aqi_max, TRY_CAST(pm25_min AS DOUBLE) AS lo, TRY_CAST(pm25_max AS DOUBLE) AS hi
      FROM aqi_bands)
SELECT c.pm25, round((b.aqi_max - b.aqi_min) / NULLIF(b.hi - b.lo, 0) * (c.pm25 - b.lo) + b.aqi_min, 0) AS aqi_pm25,
       b.aqi_category
FROM c LEFT JOIN b ON c.pm25 BETWEEN b.lo AND b.hi
"""


@pytest.fixture(scope="module")
def bands(spark):
    return Bands.from_frame(clean_breakpoints(spark.read.parquet(f"{data_dir('sf0.001')}/aqi_bands.parquet")))


def test_band_lookup_equals_a_range_join(spark, bands):
    df = spark.createDataFrame([(v,) for v in STEPS], "pm25 double")
    got = df.select(
        "pm25",
        bands.sub_index("pm25", F.col("pm25")).alias("aqi_pm25"),
        bands.band("pm25", F.col("pm25"))["aqi_category"].alias("aqi_category"),
    ).orderBy("pm25").collect()
    want = duck(data_dir("sf0.001")).execute(BAND_LOOKUP_SQL + " ORDER BY 1").fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_index_never_falls_as_concentration_rises(spark, bands):
    df = spark.createDataFrame([(v,) for v in STEPS], "pm25 double")
    idx = [r[0] for r in df.select(bands.sub_index("pm25", F.col("pm25"))).orderBy(F.col("pm25")).collect()]
    present = [v for v in idx if v is not None]
    assert present == sorted(present)
    gaps = df.where(F.col("pm25") == 25.5).select(bands.sub_index("pm25", F.col("pm25"))).first()[0]
    assert gaps is None


def test_band_table_may_have_any_length(spark):
    rows = spark.range(100).select(
        F.col("id").cast("string").alias("aqi_category"),
        F.col("id").cast("int").alias("aqi_min"),
        F.col("id").cast("int").alias("aqi_max"),
        *[F.col("id").cast("string").alias(f"{p}_{e}") for p in ("pm25", "pm10", "no2", "so2", "o3", "co", "nh3", "pb") for e in ("min", "max")],
    )
    bands = Bands.from_frame(clean_breakpoints(rows))
    value = spark.range(1).select(bands.band("pm25", F.lit(99.0))["aqi_category"], bands.capped_index("pm25", F.lit(500.0))).first()
    assert tuple(value) == ("99", 99.0)
