"""Access to the landed tables of one data folder.

A data folder holds one Parquet dataset per table (``daily_feed.parquet``,
``hourly_feed.parquet`` ...). ``Feeds`` opens them lazily with explicit
column projections, so each job's scan reads only the columns it uses and
filters reach the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reading columns of each raw feed, in file order.
DAILY_READINGS = ("pm25", "pm10", "no2", "nh3", "so2", "co", "o3")
HOURLY_READINGS = ("pm25", "pm10", "no2", "ozone", "so2", "co")
ARCHIVE_READINGS = ("pm25", "pm10", "no2", "o3", "so2", "co")
API_POLLUTANTS = ("pm25", "pm10", "no2", "so2", "co", "o3", "nh3")
BAND_POLLUTANTS = ("pm25", "pm10", "no2", "so2", "o3", "co", "nh3", "pb")

# Decimals kept when a reading is cleaned: carbon monoxide is in mg/m3 and
# keeps one decimal, everything else is rounded to a whole number.
READING_SCALE = {"co": 1}

# File-name suffixes of the three CSV families.
DAILY_SUFFIX = "_combined.csv"
HOURLY_SUFFIX = "_hourly.csv"
ARCHIVE_SUFFIX = "_aqi_dataset.csv"


def reading_scale(name: str) -> int:
    return READING_SCALE.get(name, 0)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass
class Feeds:
    """The landed tables of one data folder, opened on demand."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @property
    def daily(self) -> DataFrame:
        return self.table("daily_feed")

    @property
    def hourly(self) -> DataFrame:
        return self.table("hourly_feed")

    @property
    def archive(self) -> DataFrame:
        return self.table("archive_feed")

    @property
    def api(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def bands(self) -> DataFrame:
        return self.table("aqi_bands")

    @property
    def band_ranges(self) -> DataFrame:
        return self.table("band_ranges")

    @property
    def aliases(self) -> DataFrame:
        return self.table("city_aliases").select(
            F.lower(F.col("alias")).alias("alias"), F.lower(F.col("city")).alias("city")
        )
