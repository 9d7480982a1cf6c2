"""Cleaning and validation of the raw daily feed.

Each function is a single ``select`` over the raw rows, so Spark fuses the
whole cleaning step into one code-generated projection next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.text import (
    MISSING_MARKERS,
    PLAIN_NUMBER,
    clean_reading,
    location_loc,
    location_station,
    name_from_file,
    parse_day,
    signed_number,
    strip_ws,
    without_markers,
)
from airlake.sources.tables import DAILY_READINGS, DAILY_SUFFIX, reading_scale

CLEAN_DAILY_COLUMNS = ("city", "loc", "station", "date") + DAILY_READINGS


def daily_city(df: DataFrame) -> F.Column:
    return name_from_file(F.col("source_file"), DAILY_SUFFIX)


def clean_daily(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardises the daily feed.

    ``city`` from the file name, ``loc`` and ``station`` from the Location text,
    ``date`` parsed from ``dd-MM-yyyy`` or ``yyyy-MM-dd`` (with an optional
    time), and each reading cleaned from its own column: a plain unsigned
    decimal rounded half-up (CO to one decimal), anything else NULL. Rows are
    kept one for one, repeats included; ``keep`` carries extra raw columns.
    """
    return daily.select(
        daily_city(daily).alias("city"),
        location_loc(F.col("location")).alias("loc"),
        location_station(F.col("location")).alias("station"),
        parse_day(F.col("timestamp_text")).alias("date"),
        *[clean_reading(F.col(p), reading_scale(p)).alias(p) for p in DAILY_READINGS],
        *[F.col(k) for k in keep],
    )


def null_sentinels(daily: DataFrame) -> DataFrame:
    """Turns ``NA`` / ``None`` into NULL and reads the readings as numbers, negatives kept.

    Surrounding white space is removed; a signed decimal with an optional
    exponent is read as a double, unrounded; anything else is NULL.
    """
    return daily.select(
        daily_city(daily).alias("city"),
        "timestamp_text",
        "location",
        *[signed_number(without_markers(F.col(p))).alias(p) for p in DAILY_READINGS],
    )


def _missing(c: F.Column) -> F.Column:
    return c.isNull() | (c == "") | c.isin(*MISSING_MARKERS)


# Reasons that send a row to quarantine; the others are reported only.
BLOCKING_REASONS = ("bad_date", "missing_location", "missing_pm25", "invalid_pm25")


def validate_daily(daily: DataFrame) -> DataFrame:
    """Checks every raw daily row against the schema rules and lists why it fails.

    ``reasons`` holds sorted distinct codes: ``bad_date``, ``missing_location``,
    ``missing_<p>`` (NULL, empty, ``NA`` or ``None``) and ``invalid_<p>`` (any
    other text that is not a plain unsigned decimal). A row is valid unless it
    has a bad date, no location, or a missing or invalid PM2.5. All raw columns stay, so that
    valid rows can be used and the others repaired.
    """
    checks = [
        F.when(parse_day(F.col("timestamp_text")).isNull(), F.lit("bad_date")),
        F.when(
            F.col("location").isNull() | (strip_ws(F.col("location")) == ""),
            F.lit("missing_location"),
        ),
    ]
    for p in DAILY_READINGS:
        c = F.col(p)
        checks.append(F.when(_missing(c), F.lit(f"missing_{p}")))
        checks.append(F.when(~_missing(c) & ~c.rlike(PLAIN_NUMBER), F.lit(f"invalid_{p}")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    blocking = F.array(*[F.lit(r) for r in BLOCKING_REASONS])
    return daily.select(
        daily_city(daily).alias("city"),
        *daily.columns,
        reasons.alias("reasons"),
    ).withColumn("is_valid", ~F.arrays_overlap(F.col("reasons"), blocking))


def reading_quality_profile(daily: DataFrame) -> DataFrame:
    """Per city and pollutant, counts of valid, marker, empty, NULL and malformed readings.

    The seven readings are unpivoted with ``stack`` and counted in one
    aggregation with map-side partial aggregation, so a large city costs no
    more than its share of the scan.
    """
    pairs = ", ".join(f"'{p}', `{p}`" for p in DAILY_READINGS)
    long = daily.select(
        daily_city(daily).alias("city"),
        F.expr(f"stack({len(DAILY_READINGS)}, {pairs}) as (pollutant, value)"),
    )
    v = F.col("value")
    cls = (
        F.when(v.isNull(), "null")
        .when(v.isin(*MISSING_MARKERS), "marker")
        .when(strip_ws(v) == "", "empty")
        .when(v.rlike(PLAIN_NUMBER), "valid")
        .otherwise("invalid")
    )
    long = long.withColumn("cls", cls)
    counts = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.when(F.col("cls") == k, 1)).alias(f"n_{k}")
        for k in ("null", "marker", "empty", "valid", "invalid")
    ]
    return long.groupBy("city", "pollutant").agg(*counts)
