"""The silver daily PM2.5 index: raw feeds to one banded index value per daily row.

The whole chain is one logical plan: clean the daily rows, reduce both
fallback feeds to daily means, backfill through two left joins on
``(city, date)``, impute from the running mean of each station series, then
band and interpolate with an in-expression lookup. Results for one city never
depend on another city's rows: every join and window is keyed by city.

The index and the fallback means are stored. Every job that needs them reads the stored
tables, which are built again only when files of the landed tables have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import __version__
from airlake.operators.bands import Bands, clean_breakpoints
from airlake.operators.cleaning import clean_daily
from airlake.operators.gapfill import (
    SOURCE_ARCHIVE,
    SOURCE_HOURLY,
    archive_daily_means,
    backfill,
    backfill_and_impute,
    hourly_daily_means,
)
from airlake.session import configure, database, workspace
from airlake.sources import sinks
from airlake.sources.tables import Feeds, table_path

BACKFILL_COLUMNS = ("city", "loc", "station", "date", "pm25", "source")

# Landed tables that the daily index is built from.
INDEX_INPUTS = ("daily_feed", "hourly_feed", "archive_feed", "city_aliases", "aqi_bands")

SILVER_COLUMNS = (
    "city", "loc", "station", "date", "pm25", "aqi_pm25",
    "aqi_category", "aqi_min", "aqi_max", "pm25_min", "pm25_max",
)


def dated_daily(daily: DataFrame) -> DataFrame:
    """Cleaned daily rows with a parsed date (rows with unparseable dates are left out)."""
    return clean_daily(daily).where(F.col("date").isNotNull())


def _fallbacks(hourly_means: DataFrame, archive_means: DataFrame) -> list[tuple[DataFrame, str, str]]:
    """The daily means that fill a missing PM2.5, in order of priority."""
    return [
        (hourly_means, "pm25_hourly", SOURCE_HOURLY),
        (archive_means, "pm25_final", SOURCE_ARCHIVE),
    ]


def backfill_from_hourly(daily: DataFrame, hourly_means: DataFrame) -> DataFrame:
    """Missing daily PM2.5 filled from the hourly feed's mean for the same city and date."""
    rows = dated_daily(daily).select(*BACKFILL_COLUMNS[:-1])
    out = backfill(rows, [(hourly_means, "pm25_hourly", SOURCE_HOURLY)])
    return out.select(*BACKFILL_COLUMNS)


def backfill_cascade(daily: DataFrame, hourly_means: DataFrame, archive_means: DataFrame) -> DataFrame:
    """Missing daily PM2.5 filled from the hourly feed, then from the archive.

    Each fallback is used whenever the city has it, independently of the other.
    """
    rows = dated_daily(daily).select(*BACKFILL_COLUMNS[:-1])
    return backfill(rows, _fallbacks(hourly_means, archive_means)).select(*BACKFILL_COLUMNS)


def imputed_daily(daily: DataFrame, hourly_means: DataFrame, archive_means: DataFrame) -> DataFrame:
    """Backfilled rows with the remaining gaps imputed from each station's running mean."""
    return imputed_rows(dated_daily(daily), hourly_means, archive_means)


def imputed_rows(rows: DataFrame, hourly_means: DataFrame, archive_means: DataFrame) -> DataFrame:
    """The same for daily rows that are cleaned already (see ``dated_daily``)."""
    return backfill_and_impute(rows.select(*BACKFILL_COLUMNS[:-1]), _fallbacks(hourly_means, archive_means)).select(*BACKFILL_COLUMNS)


def add_index(rows: DataFrame, bands: Bands, column: str = "pm25") -> DataFrame:
    """Bands a PM2.5 column and interpolates ``aqi_pm25``; outside every band all stay NULL."""
    band = bands.band("pm25", F.col(column))
    return (
        rows.withColumn("_band", band)
        .withColumn("aqi_pm25", bands.sub_index("pm25", F.col(column)))
        .withColumn("aqi_category", F.col("_band.aqi_category"))
        .withColumn("aqi_min", F.col("_band.aqi_min"))
        .withColumn("aqi_max", F.col("_band.aqi_max"))
        .withColumn("pm25_min", F.col("_band.lo"))
        .withColumn("pm25_max", F.col("_band.hi"))
        .drop("_band")
    )


def silver_daily_index(
    daily: DataFrame, hourly_means: DataFrame, archive_means: DataFrame, bands: Bands
) -> DataFrame:
    """The daily index table: one row per daily row with a parsed date, repeats kept."""
    return add_index(imputed_daily(daily, hourly_means, archive_means), bands).select(*SILVER_COLUMNS)


class Lakehouse:
    """The landed tables of one data folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.feeds = Feeds(spark, data_dir)
        self._bands: Bands | None = None

    @property
    def clean_bands(self) -> DataFrame:
        return clean_breakpoints(self.feeds.bands)

    @property
    def bands(self) -> Bands:
        if self._bands is None:
            self._bands = Bands.from_frame(self.clean_bands)
        return self._bands

    def stored(self, name: str, inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` derived from the landed tables ``inputs``.

        It is built when these tables' files, or this library's version, differ from those of every
        stored version. Each version has a folder of its own: a query that still reads an older one is
        not disturbed, and a stopped write is repeated. Older versions stay until you delete them.
        """
        files = sinks.files_digest(self.spark, [table_path(self.feeds.data_dir, t) for t in inputs])
        path = self.path("derived", name, f"{__version__}-{files}")
        if not sinks.finished(self.spark, path):
            sinks.overwrite(build(), path)
        self.publish(name, path)
        return sinks.read(self.spark, path)

    def hourly_means(self) -> DataFrame:
        """One row per city and date: daily means of the hourly feed."""
        return self.stored("hourly_means", ("hourly_feed",), lambda: hourly_daily_means(self.feeds.hourly))

    def archive_means(self) -> DataFrame:
        """One row per canonical city and date: daily means of the archive feed."""
        f = self.feeds
        return self.stored(
            "archive_means", ("archive_feed", "city_aliases"), lambda: archive_daily_means(f.archive, f.aliases)
        )

    def imputed(self) -> DataFrame:
        """The daily rows after backfill and imputation, with the source of each value."""
        return self._index().select(*BACKFILL_COLUMNS)

    def silver(self) -> DataFrame:
        """The daily index."""
        return self._index().select(*SILVER_COLUMNS)

    def _index(self) -> DataFrame:
        return self.stored("daily_index", INDEX_INPUTS, self.build_index)

    def build_index(self) -> DataFrame:
        """The daily index with the source of each value, computed from the daily rows."""
        return add_index(imputed_daily(self.feeds.daily, self.hourly_means(), self.archive_means()), self.bands)

    def path(self, *parts: str) -> str:
        return sinks.join_path(workspace(self.spark, self.feeds.data_dir), *parts)

    def publish(self, name: str, path: str) -> None:
        """Names the table written at ``path``, so that SQL can read it (see ``session.database``)."""
        sinks.publish(self.spark, database(self.spark, self.feeds.data_dir), name, path)


def write_silver(house: Lakehouse) -> DataFrame:
    """Stores the breakpoint and daily index tables and returns the index as written."""
    house.stored("aqi_category", ("aqi_bands",), lambda: house.clean_bands)
    return house.silver()
