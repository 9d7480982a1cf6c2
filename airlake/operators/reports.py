"""Data-quality and coverage reports over the raw feeds, and keyed de-duplication.

Every report is a grouped aggregation with map-side partial aggregation (or
a ``min_by``/``max_by`` reduction), so a city or file holding a large share of
the rows is reduced on every task before the shuffle instead of being
gathered into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.text import (
    location_city,
    location_station,
    name_from_file,
    parse_day,
)
from airlake.operators.cleaning import clean_daily
from airlake.operators.gapfill import resolve_aliases
from airlake.sources.tables import ARCHIVE_SUFFIX, DAILY_READINGS, DAILY_SUFFIX, HOURLY_SUFFIX

FEED_SUFFIX = {"daily": DAILY_SUFFIX, "hourly": HOURLY_SUFFIX, "archive": ARCHIVE_SUFFIX}
FEED_DATE_COLUMN = {"daily": "timestamp_text", "hourly": "obs_text", "archive": "obs_text"}


def feed_days(feeds: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Row counts of the three feeds as ``(feed, city, date, landed, n_rows)``, one row per file and pair of days.

    The city comes from the file name of each feed, with alias spellings
    replaced by canonical names. Rows are counted before the aliases are
    resolved, so neither the raw rows nor a large file's share of them are
    shuffled.
    """
    parts = []
    for feed, df in feeds.items():
        counts = df.groupBy(
            "source_file",
            parse_day(F.col(FEED_DATE_COLUMN[feed])).alias("date"),
            F.to_date("landed_at").alias("landed"),
        ).agg(F.count(F.lit(1)).alias("n_rows"))
        city = name_from_file(F.col("source_file"), FEED_SUFFIX[feed])
        parts.append(counts.select(F.lit(feed).alias("feed"), city.alias("city"), "date", "landed", "n_rows"))
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    return resolve_aliases(days.where(F.col("city").isNotNull()), aliases)


def discover_feeds(feeds: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Every city with which of the daily, hourly and archive feeds it has, and their row counts."""
    counts = [
        F.coalesce(F.sum(F.when(F.col("feed") == f, F.col("n_rows"))), F.lit(0)).alias(f"rows_{f}")
        for f in FEED_SUFFIX
    ]
    per_city = feed_days(feeds, aliases).groupBy("city").agg(*counts)
    return per_city.select(
        "city",
        *[(F.col(f"rows_{f}") > 0).alias(f"has_{f}") for f in FEED_SUFFIX],
        *[F.col(f"rows_{f}") for f in FEED_SUFFIX],
    )


def feed_coverage(feeds: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Date coverage of every city in each feed: span, rows, distinct days, gaps, bad dates."""
    bad = F.when(F.col("date").isNull(), F.col("n_rows"))
    agg = feed_days(feeds, aliases).groupBy("city", "feed").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(bad), F.lit(0)).alias("n_bad_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("n_dates"),
    )
    span = F.datediff("last_date", "first_date") + 1 - F.col("n_dates")
    return agg.withColumn("n_missing_days", F.coalesce(span, F.lit(0)).cast("long"))


def lateness_band(days: F.Column) -> F.Column:
    return (
        F.when(days < 0, "early")
        .when(days <= 1, "on_time")
        .when(days <= 7, "week")
        .when(days <= 30, "month")
        .otherwise("late")
    )


def late_arrivals(feeds: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """How late rows land relative to the day they describe, per feed, city and lateness band."""
    days = feed_days(feeds, aliases).where(F.col("date").isNotNull())
    lateness = F.datediff("landed", "date")
    return days.groupBy("feed", "city", lateness_band(lateness).alias("band")).agg(
        F.sum("n_rows").alias("n_rows"), F.max(lateness).cast("int").alias("max_lateness")
    )


def duplicate_rows(daily: DataFrame) -> DataFrame:
    """Per daily file: exact repeats, and station-days carrying conflicting PM2.5 versions."""
    totals = daily.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = daily.distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("n_distinct"))
    clean = clean_daily(daily, keep=("source_file",)).where(F.col("date").isNotNull())
    versions = clean.groupBy("source_file", "city", "station", "date").agg(
        F.countDistinct("pm25").alias("_n")
    )
    conflicts = versions.where(F.col("_n") >= 2).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_conflicts")
    )
    out = totals.join(distinct, "source_file").join(conflicts, "source_file", "left")
    return out.select(
        "source_file", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        F.coalesce(F.col("n_conflicts"), F.lit(0)).alias("n_conflicts"),
    )


def normalize_locations(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical city and station for every distinct raw location text, with its row count."""
    counts = locations.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    named = counts.select(
        "location",
        location_city(F.col("location")).alias("city"),
        location_station(F.col("location")).alias("station"),
        "n_rows",
    )
    return resolve_aliases(named, aliases).select("location", "city", "station", "n_rows")


RAW_TIE_BREAK = ("timestamp_text", "location") + DAILY_READINGS


def newest_daily(daily: DataFrame, readings: tuple[str, ...], versions: dict[str, Callable[[Column, Column], Column] | None]) -> DataFrame:
    """The most recently landed row per city, station and date, under one or more conditions.

    Each entry of ``versions`` names a column that holds ``landed_at`` and the ``readings`` of the newest
    row for which its function of landing time and date is true (NULL if there is none). ``n_versions``
    counts all rows. Remaining ties keep the row whose raw texts are smallest, compared in file
    order with NULL first, so the result never depends on input order.
    ``min_by`` reduces versions before the shuffle.
    """
    base = daily.select(
        "*", *[F.col(c).alias(f"_raw_{c}") for c in RAW_TIE_BREAK]
    )
    clean_rows = clean_daily(base, keep=("landed_at",) + tuple(f"_raw_{c}" for c in RAW_TIE_BREAK))
    clean_rows = clean_rows.where(F.col("date").isNotNull())
    order = F.struct(
        (-F.unix_micros(F.col("landed_at"))).alias("_neg_landed"),
        *[F.col(f"_raw_{c}") for c in RAW_TIE_BREAK],
    )
    kept = [
        F.min_by(F.struct("landed_at", *readings), order if allowed is None else F.when(allowed(F.col("landed_at"), F.col("date")), order)).alias(name)
        for name, allowed in versions.items()
    ]
    return clean_rows.groupBy("city", "station", "date").agg(*kept, F.count(F.lit(1)).alias("n_versions"))


def deduplicate_daily(daily: DataFrame) -> DataFrame:
    """One PM2.5 reading per city, station and date: the most recently landed version."""
    return newest_daily(daily, ("pm25",), {"kept": None}).select("city", "station", "date", "kept.landed_at", "kept.pm25", "n_versions")


def latest_station_readings(daily: DataFrame) -> DataFrame:
    """The most recent valid PM2.5 reading of every station (ties: later landing, larger value)."""
    rows = clean_daily(daily, keep=("landed_at",)).where(
        F.col("station").isNotNull() & F.col("date").isNotNull() & F.col("pm25").isNotNull()
    )
    best = F.max(F.struct("date", "landed_at", "pm25"))
    return rows.groupBy("city", "station").agg(best.alias("_b")).select(
        "city", "station",
        F.col("_b.date").alias("date"),
        F.col("_b.pm25").alias("pm25"),
        F.col("_b.landed_at").alias("landed_at"),
    )


def spike_flags(
    daily: DataFrame, factor: float = 3.0, lookback_days: int = 30, min_prior_days: int = 7
) -> DataFrame:
    """Station-days whose mean PM2.5 is more than ``factor`` times the station's trailing median.

    Valid cleaned readings are first reduced to one mean per station and day
    (partial aggregation, so a hot station costs no more than its share of the
    scan). The median of the station's daily means over the previous
    ``lookback_days`` calendar days, when at least ``min_prior_days`` of them
    have a value, is the baseline; the window therefore sorts at most one row
    per station and day.
    """
    rows = clean_daily(daily).where(
        F.col("date").isNotNull() & F.col("station").isNotNull() & F.col("pm25").isNotNull()
    )
    days = rows.groupBy("city", "station", "date").agg(
        F.avg("pm25").alias("day_mean"), F.count(F.lit(1)).alias("n_rows")
    )
    w = (
        Window.partitionBy("city", "station")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-lookback_days, -1)
    )
    base = days.select(
        "*",
        F.percentile(F.col("day_mean"), F.lit(0.5)).over(w).alias("trailing_median"),
        F.count(F.lit(1)).over(w).alias("_prior"),
    )
    flagged = base.where(
        (F.col("_prior") >= min_prior_days) & (F.col("day_mean") > F.lit(factor) * F.col("trailing_median"))
    )
    return flagged.select(
        "city", "station", "date", "day_mean", "trailing_median",
        F.try_divide(F.col("day_mean"), F.col("trailing_median")).alias("ratio"),
        "n_rows",
    )
