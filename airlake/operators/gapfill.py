"""Gap filling: fallback feeds reduced to daily means, the backfill cascade, and imputation.

Design for scale:

* Fallback feeds are reduced to one row per ``(city, date)`` with a partial
  (map-side) aggregation before they meet the daily rows, so a join never
  multiplies daily rows and the shuffled fallback side is small.
* Archive file names are resolved to canonical cities on the distinct file
  names only (a dimension of at most one row per file), then joined back.
* The running mean for imputation is computed on per-series, per-date sums
  and counts, not on raw rows: the window sorts at most one row per day of
  a series, however many raw rows (or repeats) a hot station carries, and
  the result joins back on ``(city, station, date)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.text import clean_reading, name_from_file, parse_day, round_mean
from airlake.sources.tables import (
    ARCHIVE_READINGS,
    ARCHIVE_SUFFIX,
    HOURLY_READINGS,
    HOURLY_SUFFIX,
    reading_scale,
)

# Output name of each hourly reading: the hourly files call ozone "ozone".
HOURLY_OUTPUT = {"pm25": "pm25", "pm10": "pm10", "no2": "no2", "ozone": "o3", "so2": "so2", "co": "co"}

SOURCE_DAILY = "daily"
SOURCE_HOURLY = "hourly"
SOURCE_ARCHIVE = "archive"
SOURCE_IMPUTED = "imputed"


def resolve_aliases(names: DataFrame, aliases: DataFrame, column: str = "city") -> DataFrame:
    """Replaces ``column`` by the canonical city where it equals an alias.

    ``names`` should already be small (distinct names); the alias table grows
    with the number of cities, so the join is left to the planner (AQE turns
    it into a broadcast join at run time when the alias side is small).
    """
    a = aliases.select(F.col("alias"), F.col("city").alias("_canonical"))
    joined = names.join(a, names[column] == a["alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop(
        "alias", "_canonical"
    )


def _cleaned(rows: DataFrame, readings: Iterable[str]) -> DataFrame:
    """The rows with clean readings. An aggregate would parse a text once for its sum and again for its count."""
    return rows.withColumns({r: clean_reading(F.col(r), reading_scale(r)) for r in readings})


def _part_sums(rows: DataFrame, keys: tuple[str, ...], readings: tuple[str, ...]) -> DataFrame:
    """Sums and counts of cleaned readings by key, in whole tenths where a reading has a decimal."""
    aggs = []
    for r in readings:
        units = F.round(F.col(r) * 10 ** reading_scale(r), 0) if reading_scale(r) else F.col(r)
        aggs += [F.sum(units).alias(f"_sum_{r}"), F.count(r).alias(f"_n_{r}")]
    return _cleaned(rows, readings).groupBy(*keys).agg(*aggs)


def _daily_means(rows: DataFrame, readings: dict[str, str], suffix: str) -> DataFrame:
    """Cleans readings and averages them per city and date, each rounded half-up."""
    aggs = [round_mean(F.col(raw), reading_scale(out)).alias(f"{out}{suffix}") for raw, out in readings.items()]
    return _cleaned(rows, readings).groupBy("city", "date").agg(*aggs)


def hourly_daily_means(hourly: DataFrame) -> DataFrame:
    """One rounded daily mean per city and date for each of the six hourly readings.

    Each reading is cleaned and rounded as in the daily feed, averaged over all
    rows of the city and day (repeats count, NULLs ignored), and rounded again.
    """
    rows = hourly.select(
        name_from_file(F.col("source_file"), HOURLY_SUFFIX).alias("city"),
        parse_day(F.col("obs_text")).alias("date"),
        *HOURLY_READINGS,
    ).where(F.col("date").isNotNull() & F.col("city").isNotNull())
    return _daily_means(rows, HOURLY_OUTPUT, "_hourly")


def archive_cities(archive: DataFrame, aliases: DataFrame) -> DataFrame:
    """Maps each archive file name to its canonical city (one row per file)."""
    files = archive.select("source_file").distinct()
    files = files.withColumn("city", name_from_file(F.col("source_file"), ARCHIVE_SUFFIX))
    return resolve_aliases(files, aliases)


def archive_daily_means(archive: DataFrame, aliases: DataFrame) -> DataFrame:
    """One rounded daily value per canonical city and date for six archive readings.

    Readings are added up per file and day first, so only these sums are joined with the cities.
    """
    files = archive_cities(archive, aliases)
    rows = archive.select(
        "source_file", parse_day(F.col("obs_text")).alias("date"), *ARCHIVE_READINGS
    ).where(F.col("date").isNotNull())
    parts = _part_sums(rows, ("source_file", "date"), ARCHIVE_READINGS)
    parts = parts.join(files, "source_file").where(F.col("city").isNotNull())
    means = []
    for r in ARCHIVE_READINGS:
        mean = F.try_divide(F.sum(f"_sum_{r}"), F.sum(f"_n_{r}"))
        means.append((F.round(mean, 0) / 10 ** reading_scale(r)).alias(f"{r}_final"))
    return parts.groupBy("city", "date").agg(*means)


def backfill(
    daily: DataFrame,
    fallbacks: list[tuple[DataFrame, str, str]],
    column: str = "pm25",
) -> DataFrame:
    """Fills a missing daily reading from fallback daily means, in priority order.

    ``daily`` is cleaned daily rows with ``city`` and ``date``; each fallback
    is ``(means, value_column, source_name)`` with one row per city and date.
    Every daily row is kept exactly once; fallback dates without a daily row
    add nothing. ``source`` records where the value came from.
    """
    out = daily
    values = [F.col(column)]
    sources = [F.when(F.col(column).isNotNull(), F.lit(SOURCE_DAILY))]
    for means, value_col, name in fallbacks:
        out = out.join(means.select("city", "date", value_col), ["city", "date"], "left")
        sources.append(F.when(F.col(value_col).isNotNull(), F.lit(name)))
        values.append(F.col(value_col))
    drop = [v for _, v, _ in fallbacks]
    return out.withColumn("source", F.coalesce(*sources)).withColumn(
        column, F.coalesce(*values)
    ).drop(*drop)


def backfill_and_impute(
    rows: DataFrame,
    fallbacks: list[tuple[DataFrame, str, str]],
    keys: tuple[str, ...] = ("city", "station"),
    order: str = "date",
    column: str = "pm25",
) -> DataFrame:
    """Backfills from fallback daily means, then imputes from the running mean, in one join.

    A value still missing after the backfill becomes the mean of the series' known values dated on
    or before it, rounded half-up; imputed values never feed other means, and leading gaps stay NULL.
    The daily rows meet other data only once. Everything else happens on a
    table of one row per series and day: the rows are pre-aggregated per
    ``(keys, order)`` (partial aggregation, so a hot station is reduced on
    every task), the fallback means join that small table on ``(city, date)``,
    and the running mean is a window over it, bounded by the number of days of
    a series. The result joins back to the rows on ``(keys, order)``; a NULL
    key matches only NULL.
    """
    value_cols = [v for _, v, _ in fallbacks]
    fb = None
    for means, value_col, _ in fallbacks:
        m = means.select("city", "date", value_col)
        fb = m if fb is None else fb.join(m, ["city", "date"], "full")
    per_day = rows.groupBy(*keys, order).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(column).alias("_known"),
        F.coalesce(F.sum(column), F.lit(0.0)).alias("_sum"),
    )
    if fb is not None:
        per_day = per_day.join(fb, ["city", "date"], "left")
        fallback = F.coalesce(*[F.col(v) for v in value_cols])
    else:
        fallback = F.lit(None).cast("double")
    missing = F.col("_n") - F.col("_known")
    day_sum = F.col("_sum") + F.when(fallback.isNotNull(), missing * fallback).otherwise(F.lit(0.0))
    day_n = F.col("_known") + F.when(fallback.isNotNull(), missing).otherwise(F.lit(0))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    day = per_day.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(order).alias("_k_order"),
        *[F.col(v) for v in value_cols],
        F.try_divide(F.sum(day_sum).over(w), F.sum(day_n).over(w)).alias("_running"),
    )
    cond = [rows[k].eqNullSafe(day[f"_k_{k}"]) for k in keys] + [rows[order] == day["_k_order"]]
    joined = rows.join(day, cond, "left")
    value = F.coalesce(F.col(column), *[F.col(v) for v in value_cols], F.round(F.col("_running"), 0))
    sources = [F.when(F.col(column).isNotNull(), F.lit(SOURCE_DAILY))]
    sources += [F.when(F.col(v).isNotNull(), F.lit(name)) for _, v, name in fallbacks]
    sources.append(F.when(F.col("_running").isNotNull(), F.lit(SOURCE_IMPUTED)))
    out = joined.select(
        *[F.col(c) for c in rows.columns if c != column],
        value.alias(column),
        F.coalesce(*sources).alias("source"),
    )
    return out


def fill_readings(
    rows: DataFrame,
    fallback: DataFrame | None,
    spec: dict[str, tuple[list[str], int]],
    keys: tuple[str, ...] = ("city", "station"),
    order: str = "date",
) -> DataFrame:
    """Backfills and imputes several readings at once, with one join of the rows.

    ``spec`` maps each reading column to its fallback value columns (in
    priority order, found in ``fallback`` by ``city`` and ``date``) and its
    decimal scale. A missing reading takes the first fallback value, else the
    running mean of the series' known and backfilled values dated on or before
    it, rounded half-up to the reading's scale. Sums run on values scaled to
    whole numbers, so they are exact whatever the order of addition.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for p, (_, scale) in spec.items():
        m = float(10**scale)
        aggs.append(F.count(p).alias(f"_k_{p}"))
        aggs.append(F.coalesce(F.sum(F.round(F.col(p) * m, 0)), F.lit(0.0)).alias(f"_s_{p}"))
    per_day = rows.groupBy(*keys, order).agg(*aggs)
    if fallback is not None:
        per_day = per_day.join(fallback, ["city", "date"], "left")
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cols = [*[F.col(k).alias(f"_key_{k}") for k in keys], F.col(order).alias("_key_order")]
    for p, (fallback_cols, scale) in spec.items():
        m = float(10**scale)
        fb = F.coalesce(*[F.col(c) for c in fallback_cols]) if fallback_cols else F.lit(None).cast("double")
        missing = F.col("_n") - F.col(f"_k_{p}")
        day_sum = F.col(f"_s_{p}") + F.when(fb.isNotNull(), missing * F.round(fb * m, 0)).otherwise(F.lit(0.0))
        day_n = F.col(f"_k_{p}") + F.when(fb.isNotNull(), missing).otherwise(F.lit(0))
        cols.append(fb.alias(f"_fb_{p}"))
        cols.append(F.try_divide(F.sum(day_sum).over(w), F.sum(day_n).over(w)).alias(f"_run_{p}"))
    day = per_day.select(*cols)
    cond = [rows[k].eqNullSafe(day[f"_key_{k}"]) for k in keys] + [rows[order] == day["_key_order"]]
    joined = rows.join(day, cond, "left")
    filled = []
    for p, (_, scale) in spec.items():
        m = float(10**scale)
        imputed = F.round(F.col(f"_run_{p}"), 0) / F.lit(m)
        filled.append(F.coalesce(F.col(p), F.col(f"_fb_{p}"), imputed).alias(p))
    return joined.select(*[F.col(c) for c in rows.columns if c not in spec], *filled)
