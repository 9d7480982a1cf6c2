"""Summaries of the daily index by city, station and period.

All summaries first aggregate (with map-side partial aggregation) down to at
most one row per city, station and day or month, and only then use windows;
a window therefore sorts a bounded number of rows per key however large one
city or station is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.text import clean_reading, hour_of, month_label, month_start, name_from_file
from airlake.operators.bands import Bands
from airlake.sources.tables import HOURLY_SUFFIX


def monthly_index_by(silver: DataFrame, bands: Bands, key: str) -> DataFrame:
    """Mean daily index per ``key`` and month, rounded half-up, with its category.

    Repeated daily rows count each time; NULL index values are ignored.
    """
    agg = silver.groupBy(key, month_label(F.col("date")).alias("month")).agg(
        F.round(F.avg("aqi_pm25"), 0).alias("avg_aqi"),
        F.min(month_start(F.col("date"))).alias("month_start"),
    )
    return agg.withColumn("aqi_category", bands.category_of(F.col("avg_aqi")))


def gold_monthly(silver: DataFrame, bands: Bands) -> DataFrame:
    """Average index by raw location name and ``MM-yyyy`` month, labelled with its category."""
    return monthly_index_by(silver, bands, "loc").select("loc", "month", "avg_aqi", "aqi_category")


def city_monthly_index(silver: DataFrame, bands: Bands) -> DataFrame:
    """Each city's average index and category per month, with the month's first day."""
    return monthly_index_by(silver, bands, "city").select(
        "city", "month", "month_start", "avg_aqi", "aqi_category"
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Count, minimum, mean and maximum of PM2.5 and the index per city and day."""
    return silver.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("pm25").alias("n_pm25"),
        F.min("pm25").alias("min_pm25"),
        F.avg("pm25").alias("avg_pm25"),
        F.max("pm25").alias("max_pm25"),
        F.avg("aqi_pm25").alias("avg_aqi"),
        F.max("aqi_pm25").alias("max_aqi"),
    )


def city_month_trend(silver: DataFrame) -> DataFrame:
    """Month-on-month change of each city's rounded average index; gaps are never bridged."""
    monthly = silver.groupBy("city", month_start(F.col("date")).alias("month_start")).agg(
        F.round(F.avg("aqi_pm25"), 0).alias("avg_aqi")
    )
    w = Window.partitionBy("city").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_value = F.lag("avg_aqi").over(w)
    adjacent = prev_month == F.add_months(F.col("month_start"), -1)
    out = monthly.withColumn("prev_avg_aqi", F.when(adjacent, prev_value))
    return out.withColumn("change", F.col("avg_aqi") - F.col("prev_avg_aqi"))


def rank_stations(silver: DataFrame, k: int = 5) -> DataFrame:
    """Stations of each city ranked by mean index per year (1 = worst); ranks up to ``k`` kept."""
    rows = silver.where(F.col("station").isNotNull() & F.col("aqi_pm25").isNotNull())
    means = rows.groupBy("city", F.year("date").alias("year"), "station").agg(
        F.avg("aqi_pm25").alias("mean_aqi")
    )
    w = Window.partitionBy("city", "year").orderBy(F.col("mean_aqi").desc())
    ranked = means.withColumn("station_rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("station_rank") <= k)


def threshold_alerts(silver: DataFrame, bands: Bands, threshold: float = 301) -> DataFrame:
    """Station-days whose largest index reaches ``threshold``, with category and row count."""
    days = silver.groupBy("city", "station", "date").agg(
        F.max("aqi_pm25").alias("max_aqi"),
        F.count(F.when(F.col("aqi_pm25") >= threshold, 1)).alias("n_rows"),
    )
    return days.where(F.col("max_aqi") >= threshold).select(
        "city", "station", "date", "max_aqi",
        bands.category_of(F.col("max_aqi")).alias("aqi_category"), "n_rows",
    )


def city_daily_index(silver: DataFrame) -> DataFrame:
    """One rounded index per city and date: the mean of its non-NULL values; empty days skipped."""
    return (
        silver.groupBy("city", "date")
        .agg(F.round(F.avg("aqi_pm25"), 0).alias("daily_aqi"))
        .where(F.col("daily_aqi").isNotNull())
    )


def category_day_counts(silver: DataFrame, bands: Bands) -> DataFrame:
    """Days per city, year and category of the city's daily index."""
    days = city_daily_index(silver).withColumn("aqi_category", bands.category_of(F.col("daily_aqi")))
    return (
        days.where(F.col("aqi_category").isNotNull())
        .groupBy("city", F.year("date").alias("year"), "aqi_category")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )


def worst_days(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the highest daily index in each city (ties to the earlier date)."""
    w = Window.partitionBy("city").orderBy(F.col("daily_aqi").desc(), F.col("date").asc())
    ranked = city_daily_index(silver).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("city", "position", "date", "daily_aqi")


def pollution_episodes(silver: DataFrame, threshold: float = 201, min_days: int = 3) -> DataFrame:
    """Runs of consecutive bad days per station (largest index at least ``threshold``).

    Gaps-and-islands: consecutive bad dates share ``date - row_number``. The
    window runs over one row per bad station-day, not over raw rows.
    """
    bad = (
        silver.where(F.col("station").isNotNull())
        .groupBy("city", "station", "date")
        .agg(F.max("aqi_pm25").alias("day_max"))
        .where(F.col("day_max") >= threshold)
    )
    w = Window.partitionBy("city", "station").orderBy("date")
    islands = bad.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w)))
    runs = islands.groupBy("city", "station", "_grp").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("day_max").alias("peak_aqi"),
    )
    return runs.where(F.col("n_days") >= min_days).drop("_grp")


def remaining_missing(silver: DataFrame) -> DataFrame:
    """Daily rows whose PM2.5 is still missing after backfill and imputation."""
    return silver.where(F.col("pm25").isNull()).select("city", "loc", "station", "date")


def approx_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PM2.5 per city and year.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches across tasks, so a large city never gathers its values
    in one place; relative rank error is about ``1 / accuracy``.
    """
    rows = silver.where(F.col("pm25").isNotNull())
    q = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("city", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "city", "year", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting stations per city and year (HyperLogLog++)."""
    rows = clean.where(
        F.col("date").isNotNull() & F.col("station").isNotNull() & F.col("pm25").isNotNull()
    )
    return rows.groupBy("city", F.year("date").alias("year")).agg(
        F.approx_count_distinct("station", rsd).cast("double").alias("stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def pollutant_monthly_means(clean: DataFrame, readings: tuple[str, ...]) -> DataFrame:
    """Unrounded monthly mean of each cleaned reading per city (no backfill)."""
    rows = clean.where(F.col("date").isNotNull())
    return rows.groupBy("city", month_start(F.col("date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(p).alias(p) for p in readings]
    )


def daily_city_series(silver: DataFrame) -> DataFrame:
    """One unrounded mean index per city and date present: the series the forecasts model."""
    return silver.groupBy("city", "date").agg(F.avg("aqi_pm25").alias("target"))


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Mean cleaned PM2.5 by city and hour of day over the hourly feed.

    Rows whose time text has no parseable date or no time of day are skipped;
    repeats count. One partial aggregation per task, then at most 24 rows per
    city cross the shuffle.
    """
    rows = hourly.select(
        name_from_file(F.col("source_file"), HOURLY_SUFFIX).alias("city"),
        hour_of(F.col("obs_text")).alias("hour"),
        clean_reading(F.col("pm25"), 0).alias("pm25"),
    ).where(F.col("hour").isNotNull())
    return rows.groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("pm25").alias("n_values"),
        F.avg("pm25").alias("mean_pm25"),
    )
