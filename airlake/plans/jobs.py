"""Jobs over one folder of landed tables.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame. Jobs that maintain tables write them under the shared
work folder (see ``airlake.session``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.text import display_number
from airlake.operators import changes, cleaning, reports, summaries
from airlake.operators.bands import parse_band_ranges as _parse_band_ranges
from airlake.operators.gapfill import fill_readings
from airlake.plans import daily_index as di
from airlake.sources import sinks
from airlake.sources.tables import DAILY_READINGS, reading_scale


# ---- breakpoints -----------------------------------------------------------

def clean_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric breakpoint bounds, written as the silver breakpoint table."""
    house = di.Lakehouse(spark, data_dir)
    return house.stored("aqi_category", ("aqi_bands",), lambda: house.clean_bands)


def parse_band_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bounds from the range-text breakpoint table."""
    return _parse_band_ranges(di.Lakehouse(spark, data_dir).feeds.band_ranges)


# ---- cleaning and validation -------------------------------------------------

def clean_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feed standardised: city, loc, station, date and seven numeric readings."""
    return cleaning.clean_daily(di.Lakehouse(spark, data_dir).feeds.daily)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings with missing markers as NULL, read as signed numbers."""
    return cleaning.null_sentinels(di.Lakehouse(spark, data_dir).feeds.daily)


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and pollutant, how the raw readings split into quality classes."""
    return cleaning.reading_quality_profile(di.Lakehouse(spark, data_dir).feeds.daily)


def validate_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates raw daily rows, writing valid rows onward and failing rows to quarantine."""
    house = di.Lakehouse(spark, data_dir)
    checked_path = house.path("bronze", "daily_checked")
    sinks.overwrite(cleaning.validate_daily(house.feeds.daily), checked_path)
    checked = sinks.read(spark, checked_path)
    sinks.overwrite(checked.where("is_valid").drop("reasons", "is_valid"), house.path("silver", "daily_valid"))
    sinks.overwrite(checked.where("not is_valid"), house.path("quarantine", "daily_rows"))
    return checked.select("city", "timestamp_text", "location", "pm25", "reasons", "is_valid")


# ---- gap filling -------------------------------------------------------------

def hourly_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feed reduced to one rounded daily mean per city and date."""
    return di.Lakehouse(spark, data_dir).hourly_means()


def archive_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive feed reduced to one rounded daily value per canonical city and date."""
    return di.Lakehouse(spark, data_dir).archive_means()


def backfill_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 with gaps filled from the hourly feed only."""
    house = di.Lakehouse(spark, data_dir)
    return di.backfill_from_hourly(house.feeds.daily, house.hourly_means())


def backfill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 with gaps filled from the hourly feed, then the archive."""
    house = di.Lakehouse(spark, data_dir)
    return di.backfill_cascade(house.feeds.daily, house.hourly_means(), house.archive_means())


def impute_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled PM2.5 with remaining gaps imputed from the running mean of each series."""
    return di.Lakehouse(spark, data_dir).imputed()


def backfill_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how many PM2.5 values came from each source or stayed missing."""
    rows = di.Lakehouse(spark, data_dir).imputed()
    src = F.col("source")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(src == "daily", 1)).alias("n_daily"),
        F.count(F.when(src == "hourly", 1)).alias("n_hourly"),
        F.count(F.when(src == "archive", 1)).alias("n_archive"),
        F.count(F.when(src == "imputed", 1)).alias("n_imputed"),
        F.count(F.when(F.col("pm25").isNull(), 1)).alias("n_missing"),
    )


# ---- the daily index and what is built on it -------------------------------------

def build_silver_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feeds to the silver daily index; writes the breakpoint and index tables."""
    return di.write_silver(di.Lakehouse(spark, data_dir))


def build_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average index per location, written as the gold table (schemas merged)."""
    house = di.Lakehouse(spark, data_dir)
    path = house.path("gold", "monthly")
    sinks.overwrite_evolving(spark, summaries.gold_monthly(house.silver(), house.bands), path)
    house.publish("monthly_index", path)
    return sinks.read(spark, path).select("loc", "month", "avg_aqi", "aqi_category")


def city_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's average index and category per month."""
    house = di.Lakehouse(spark, data_dir)
    return summaries.city_monthly_index(house.silver(), house.bands)


def formatted_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index rows with readings as display text, for export."""
    s = di.Lakehouse(spark, data_dir).silver()
    return s.select(
        "city", "station",
        F.date_format("date", "dd-MM-yyyy").alias("date_text"),
        display_number(F.col("pm25")).alias("pm25_text"),
        display_number(F.col("aqi_pm25")).alias("aqi_text"),
        "aqi_category",
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, mean and maximum of PM2.5 and the index per city and day."""
    return summaries.daily_summary(di.Lakehouse(spark, data_dir).silver())


def city_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change of each city's average index."""
    return summaries.city_month_trend(di.Lakehouse(spark, data_dir).silver())


def rank_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five worst-ranked stations of each city and year by mean index."""
    return summaries.rank_stations(di.Lakehouse(spark, data_dir).silver(), 5)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose index reaches 301 (Very Poor or worse)."""
    house = di.Lakehouse(spark, data_dir)
    return summaries.threshold_alerts(house.silver(), house.bands, 301)


def category_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per city, year and category of the city's daily index."""
    house = di.Lakehouse(spark, data_dir)
    return summaries.category_day_counts(house.silver(), house.bands)


def city_month_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of each cleaned daily reading per city."""
    clean = cleaning.clean_daily(di.Lakehouse(spark, data_dir).feeds.daily)
    return summaries.pollutant_monthly_means(clean, DAILY_READINGS)


def worst_days_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the highest daily index in each city."""
    return summaries.worst_days(di.Lakehouse(spark, data_dir).silver(), 10)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive Poor-or-worse days per station."""
    return summaries.pollution_episodes(di.Lakehouse(spark, data_dir).silver(), 201, 3)


def remaining_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows whose PM2.5 is still missing after backfill and imputation."""
    return summaries.remaining_missing(di.Lakehouse(spark, data_dir).silver())


def hourly_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 by city and hour of day from the hourly feed."""
    return summaries.diurnal_profile(di.Lakehouse(spark, data_dir).feeds.hourly)


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentile per city and year."""
    return summaries.approx_percentiles(di.Lakehouse(spark, data_dir).silver())


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per city and year."""
    clean = cleaning.clean_daily(di.Lakehouse(spark, data_dir).feeds.daily)
    return summaries.approx_distinct_stations(clean)


def daily_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean index value per city and date."""
    return summaries.daily_city_series(di.Lakehouse(spark, data_dir).silver())


# ---- coverage, quality and de-duplication -----------------------------------------

def _feed_frames(house: di.Lakehouse) -> dict[str, DataFrame]:
    f = house.feeds
    return {"daily": f.daily, "hourly": f.hourly, "archive": f.archive}


def discover_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city with the feeds it has (archive names matched through aliases)."""
    house = di.Lakehouse(spark, data_dir)
    return reports.discover_feeds(_feed_frames(house), house.feeds.aliases)


def feed_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage of every city in each feed."""
    house = di.Lakehouse(spark, data_dir)
    return reports.feed_coverage(_feed_frames(house), house.feeds.aliases)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land relative to their day, per feed, city and lateness band."""
    house = di.Lakehouse(spark, data_dir)
    return reports.late_arrivals(_feed_frames(house), house.feeds.aliases)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and conflicting PM2.5 versions per daily file."""
    return reports.duplicate_rows(di.Lakehouse(spark, data_dir).feeds.daily)


def normalize_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical city and station for every raw location text of the daily and hourly feeds."""
    f = di.Lakehouse(spark, data_dir).feeds
    locations = f.daily.select("location").unionByName(f.hourly.select("location"))
    return reports.normalize_locations(locations, f.aliases)


def deduplicate_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily reading per city, station and date: the most recently landed version."""
    return reports.deduplicate_daily(di.Lakehouse(spark, data_dir).feeds.daily)


def monthly_index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's monthly index at its first release and now, and how far it moved."""
    house = di.Lakehouse(spark, data_dir)
    return changes.monthly_revisions(house.feeds.daily, house.bands)


def long_term_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of each city's index, whatever the season and whichever stations report."""
    return changes.long_term_trend(di.Lakehouse(spark, data_dir).silver())


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent valid PM2.5 reading of every daily-feed station."""
    return reports.latest_station_readings(di.Lakehouse(spark, data_dir).feeds.daily)


def all_pollutant_sub_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index value of each of the seven daily readings from its own breakpoint bounds."""
    house = di.Lakehouse(spark, data_dir)
    rows = di.dated_daily(house.feeds.daily)
    bands = house.bands
    return rows.select(
        "city", "station", "date",
        *[bands.sub_index(p, F.col(p)).alias(f"{p}_index") for p in DAILY_READINGS],
    )


def _capped_sub_indices(rows: DataFrame, bands) -> DataFrame:
    """The sub-indices of each row, in which a reading above its top band has that band's highest index."""
    indices = [bands.capped_index(p, F.col(p)).alias(f"{p}_index") for p in DAILY_READINGS]
    return rows.select("city", "station", "date", *indices)


def _overall_index(subs: DataFrame, bands) -> DataFrame:
    """The highest sub-index of each row, the pollutant that sets it (first in reading order), its category."""
    indices = [F.col(f"{p}_index") for p in DAILY_READINGS]
    overall = F.greatest(*indices)
    dominant = F.coalesce(*[F.when(F.col(f"{p}_index") == overall, F.lit(p)) for p in DAILY_READINGS])
    n_indexed = sum((c.isNotNull().cast("int") for c in indices), F.lit(0))
    return subs.select(
        "city", "station", "date",
        overall.alias("aqi"),
        dominant.alias("dominant_pollutant"),
        bands.category_of(overall).alias("aqi_category"),
        n_indexed.alias("n_indexed"),
    )


def dominant_pollutant_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall index of each daily row: the highest of its seven sub-indices, and which pollutant sets it.

    The overall index is the usual reading of an air-quality index: a day is as
    bad as its worst pollutant. Ties go to the first pollutant in the order
    pm25, pm10, no2, nh3, so2, co, o3. Rows without any indexed reading keep a
    NULL index and pollutant.
    """
    house = di.Lakehouse(spark, data_dir)
    bands = house.bands
    return _overall_index(_capped_sub_indices(di.dated_daily(house.feeds.daily), bands), bands)


def backfilled_overall_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall index of each daily row after all seven readings are backfilled and imputed.

    Each reading is filled as PM2.5 is in the daily index: the daily value,
    else the hourly then the archive daily mean of the city and date (NH3 has
    no fallback), else the running mean of the station's series rounded to the
    reading's scale. The seven filled readings are indexed from their own
    bands; the highest index and its pollutant are reported.
    """
    house = di.Lakehouse(spark, data_dir)
    rows = di.dated_daily(house.feeds.daily).select("city", "station", "date", *DAILY_READINGS)
    fallback = house.hourly_means().join(house.archive_means(), ["city", "date"], "full")
    spec = {
        p: (([] if p == "nh3" else [f"{p}_hourly", f"{p}_final"]), reading_scale(p)) for p in DAILY_READINGS
    }
    filled = fill_readings(rows, fallback, spec)
    bands = house.bands
    return _overall_index(_capped_sub_indices(filled, bands), bands)


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, how many calendar days carry a valid daily PM2.5 reading before backfill.

    ``n_days`` counts days with any row, ``n_valid_days`` days with at least one
    valid reading, and ``completeness`` is ``n_valid_days`` over the days of the
    month. Rows without a station or a parseable date are left out. Days are
    deduplicated per station first, so the distinct count never gathers a hot
    station's rows in one place.
    """
    rows = di.dated_daily(di.Lakehouse(spark, data_dir).feeds.daily).where(F.col("station").isNotNull())
    days = rows.groupBy("city", "station", "date").agg(F.count("pm25").alias("_valid"))
    month = F.trunc(F.col("date"), "month")
    per_month = days.groupBy("city", "station", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("_valid") > 0, 1)).alias("n_valid_days"),
    )
    length = F.dayofmonth(F.last_day(F.col("month_start")))
    return per_month.select(
        "city", "station", "month_start", "n_days", "n_valid_days",
        (F.col("n_valid_days") / length).alias("completeness"),
    )


def fallback_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each fallback feed's daily PM2.5 differs from the daily feed, per city.

    On every city and date where the daily feed has a valid PM2.5 (its mean over
    the day's rows, unrounded) and a fallback feed has a daily mean, the
    difference is fallback minus daily. One row per city and fallback feed:
    days compared, mean difference (bias), mean and largest absolute
    difference. Everything is aggregated per city and day before the join, so
    the join meets one row per city and day on each side.
    """
    house = di.Lakehouse(spark, data_dir)
    daily = (
        di.dated_daily(house.feeds.daily)
        .groupBy("city", "date")
        .agg(F.avg("pm25").alias("daily_pm25"))
        .where(F.col("daily_pm25").isNotNull())
    )
    fallbacks = house.hourly_means().select(
        "city", "date", F.lit("hourly").alias("feed"), F.col("pm25_hourly").alias("fallback_pm25")
    ).unionByName(
        house.archive_means().select(
            "city", "date", F.lit("archive").alias("feed"), F.col("pm25_final").alias("fallback_pm25")
        )
    ).where(F.col("fallback_pm25").isNotNull())
    diff = F.col("fallback_pm25") - F.col("daily_pm25")
    return daily.join(fallbacks, ["city", "date"]).groupBy("city", "feed").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(diff).alias("mean_diff"),
        F.avg(F.abs(diff)).alias("mean_abs_diff"),
        F.max(F.abs(diff)).alias("max_abs_diff"),
    )


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose mean PM2.5 exceeds three times the station's trailing 30-day median."""
    return reports.spike_flags(di.Lakehouse(spark, data_dir).feeds.daily)

