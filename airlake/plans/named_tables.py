"""The bronze, silver and gold layers as named tables, refreshed only where new rows change them.

Each layer is made from the saved one before it. The bronze tables keep the feed rows by file. With
every file goes a fingerprint of its rows, so a refresh finds the files that received rows, saves these
again, and computes the daily index anew for their cities only. The summary is small and is made anew from
the saved index whenever that changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.text import name_from_file
from airlake.operators.bands import Bands, clean_breakpoints
from airlake.operators.gapfill import archive_cities, archive_daily_means, hourly_daily_means
from airlake.operators.summaries import gold_monthly
from airlake.plans.daily_index import SILVER_COLUMNS, Lakehouse, silver_daily_index
from airlake.sources import sinks
from airlake.sources.tables import DAILY_SUFFIX, HOURLY_SUFFIX

BRONZE = {"daily": "bronze_schema.daily", "hourly": "bronze_schema.hourly", "archive": "bronze_schema.archive"}
BANDS, INDEX, SUMMARY = "silver_schema.aqi_category", "silver_schema.daily_index", "gold_schema.union"

# Feed rows landed before this instant are published first, all rows after that.
FIRST_RELEASE = "2023-01-01 00:00:00"


def file_fingerprints(rows: DataFrame) -> DataFrame:
    """Number and digest of each file's rows; both ignore the order of the rows, and count repeats."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))


class NamedTables:
    """The six tables, and below ``root`` their files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return sinks.join_path(self.root, *name.split("."))

    def save(self, rows: DataFrame, name: str, partition_by: tuple[str, ...] = (), only_given: bool = False) -> None:
        """Replaces a table, or only the partitions that ``rows`` hold, and names it in the catalog."""
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        if only_given:
            sinks.overwrite_partitions(rows, self.path(name), partition_by)
            self.spark.catalog.recoverPartitions(name)
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("path", self.path(name))
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)

    def refresh_feed(self, feed: str, rows: DataFrame, anew: bool) -> DataFrame | None:
        """Saves the files of a feed that changed since the last refresh, and returns their names."""
        name = BRONZE[feed]
        prints, kept = self.spark.read.parquet, self.path(f"fingerprints.{feed}")
        version = sinks.latest_version(self.spark, kept)
        found = file_fingerprints(rows)
        if not anew:
            known = prints(sinks.join_path(kept, f"version={version}"))
            found = found.withColumn("changed", F.lit(True)).join(known, ["source_file", "n", "digest"], "left_anti").unionByName(
                found.withColumn("changed", F.lit(False)).join(known, ["source_file", "n", "digest"], "left_semi")
            )
        else:
            found = found.withColumn("changed", F.lit(True))
        # The fingerprints are written last: a refresh that stops before is repeated.
        found = found.persist()
        changed = found.where("changed").select("source_file")
        if not anew and changed.isEmpty():
            return None
        self.save(rows if anew else rows.join(changed, "source_file", "left_semi"), name, ("source_file",), only_given=not anew)
        sinks.overwrite(found.drop("changed"), sinks.join_path(kept, f"version={version + 1}"))
        return changed

    def refresh(self, feeds: dict[str, DataFrame], bands: DataFrame, aliases: DataFrame, anew: bool = False) -> dict[str, bool]:
        """Brings all tables up to the given feed rows, and tells which were written.

        ``anew`` writes them all, as does a session whose catalog doesn't know them. Feeds only grow: a
        file that is gone from its feed stays in the tables.
        """
        anew = anew or not all(self.spark.catalog.tableExists(t) for t in (*BRONZE.values(), BANDS, INDEX, SUMMARY))
        changed = {feed: self.refresh_feed(feed, rows, anew) for feed, rows in feeds.items()}
        written = {BRONZE[feed]: files is not None for feed, files in changed.items()}
        if anew:
            self.save(clean_breakpoints(bands), BANDS)
        if any(written.values()):
            self._refresh_index(changed, aliases, anew)
            index = self.spark.table(INDEX)
            self.save(gold_monthly(index, Bands.from_frame(self.spark.table(BANDS))), SUMMARY)
        return written | {BANDS: anew, INDEX: any(written.values()), SUMMARY: any(written.values())}

    def _refresh_index(self, changed: dict[str, DataFrame | None], aliases: DataFrame, anew: bool) -> None:
        daily, hourly, archive = (self.spark.table(BRONZE[feed]) for feed in ("daily", "hourly", "archive"))
        if not anew:
            suffixes = {"daily": DAILY_SUFFIX, "hourly": HOURLY_SUFFIX}
            cities = [files.select(name_from_file("source_file", suffixes[f]).alias("city")) for f, files in changed.items() if files is not None and f in suffixes]
            if changed["archive"] is not None:
                cities.append(archive_cities(changed["archive"], aliases).select("city"))
            touched = cities[0]
            for more in cities[1:]:
                touched = touched.unionByName(more)
            city = name_from_file("source_file", DAILY_SUFFIX)
            daily = daily.join(touched.distinct(), city.eqNullSafe(touched["city"]), "left_semi")
        rows = silver_daily_index(daily, hourly_daily_means(hourly), archive_daily_means(archive, aliases), Bands.from_frame(self.spark.table(BANDS)))
        self.save(rows.select(*SILVER_COLUMNS), INDEX, ("city",), only_given=not anew)


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the layers from the rows landed before 2023, then from all rows, then once more.

    Returns one row per run and table: its rows, those with an index value, and whether the run wrote it.
    """
    house = Lakehouse(spark, data_dir)
    f, tables = house.feeds, NamedTables(spark, house.path("named"))
    feeds = {"daily": f.daily, "hourly": f.hourly, "archive": f.archive}
    early = {name: rows.where(F.col("landed_at") < F.lit(FIRST_RELEASE).cast("timestamp")) for name, rows in feeds.items()}
    indexed = {INDEX: "aqi_pm25", SUMMARY: "avg_aqi"}
    report = []
    for run, rows in enumerate((early, feeds, feeds), 1):
        for name, written in tables.refresh(rows, f.bands, f.aliases, anew=run == 1).items():
            counts = F.count(F.lit(1)), F.count(indexed[name]) if name in indexed else F.lit(None).cast("long")
            report.append((run, name, *spark.table(name).agg(*counts).first(), written))
    return spark.createDataFrame(report, "run int, table_name string, n_rows long, n_indexed long, written boolean")
