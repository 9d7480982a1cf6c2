"""What changed between versions of readings, and how much published values moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.operators.bands import Bands
from airlake.operators.reports import newest_daily
from airlake.sources.tables import API_POLLUTANTS


def observation_changes(parsed: DataFrame) -> DataFrame:
    """New API observations and corrections of their readings, one row for each.

    Versions of an observation share ``station_id`` and ``observed_at``, and follow each other by
    ``fetched_at``, then ``response_id``. The first is an ``insert``; a later one is an ``update`` if any
    reading differs from the version just before it. A repeated delivery gives no row, and a value
    that is set back gives another update. ``changed`` names the readings that differ; those of an
    insert are the ones it has.
    """
    versions = Window.partitionBy("station_id", "observed_at").orderBy("fetched_at", "response_id")
    before = F.lag(F.struct(*API_POLLUTANTS)).over(versions)
    rows = parsed.select("*", F.row_number().over(versions).alias("version"), before.alias("before"))
    differs = [F.when(~F.col(p).eqNullSafe(F.col("before")[p]), F.lit(p)) for p in API_POLLUTANTS]
    rows = rows.withColumn("changed", F.array_sort(F.array_compact(F.array(*differs))))
    return rows.where((F.col("version") == 1) | (F.size("changed") > 0)).select(
        "response_id", "batch_id", "station_id", "observed_at", "fetched_at",
        F.when(F.col("version") == 1, "insert").otherwise("update").alias("change"), "changed", *API_POLLUTANTS,
    )


def monthly_revisions(daily: DataFrame, bands: Bands) -> DataFrame:
    """How far each city's monthly index moved after its first release.

    A month is released on the second day of the next month. The first value rests on the newest daily
    rows landed by then, the final value on the newest of all. Both versions of a station's day come
    from one pass over the rows.
    """
    release = lambda date: F.date_add(F.add_months(F.trunc(date, "month"), 1), 1).cast("timestamp")
    days = newest_daily(daily, ("pm25",), {"final": None, "first": lambda landed, date: landed < release(date)})
    index = {v: bands.sub_index("pm25", F.col(f"{v}.pm25")) for v in ("first", "final")}
    monthly = days.groupBy("city", F.trunc("date", "month").alias("month_start")).agg(
        F.count("first").alias("n_first"), F.count("final").alias("n_final"),
        *[F.round(F.avg(index[v]), 0).alias(f"{v}_aqi") for v in ("first", "final")],
    )
    categories = {f"{v}_category": bands.category_of(F.col(f"{v}_aqi")) for v in ("first", "final")}
    return monthly.withColumns(categories).select(
        "city", "month_start", "n_first", "n_final", "first_aqi", "final_aqi",
        (F.col("final_aqi") - F.col("first_aqi")).alias("revision"), "first_category", "final_category",
        (~F.col("first_category").eqNullSafe(F.col("final_category"))).alias("category_changed"),
    )


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of ``value`` for each ``key``; the mean of the two middle ones if even in number.

    An approximate sketch tells where the median lies within two percent of the values. Only the
    different values there are sorted, so a key with a third of all rows is no burden to one task.
    """
    near = rows.groupBy(key).agg(F.count(value).alias("n"), F.percentile_approx(value, [0.49, 0.51], 1000).alias("near"))
    rows = rows.join(near.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
    below, inside = F.col(value) < F.col("near")[0], F.col(value).between(F.col("near")[0], F.col("near")[1])
    counts = rows.where(below | inside).groupBy(key, "n", F.when(inside, F.col(value)).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    upto = F.sum("c").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("v")))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    ranked = counts.withColumn("upto", upto).where("v is not null")
    middle = [F.min(F.when(F.col("upto") >= place, F.col("v"))) for place in (low, high)]
    return ranked.groupBy(key).agg(((middle[0] + middle[1]) / 2).alias("median"))


def long_term_trend(index: DataFrame) -> DataFrame:
    """The yearly change of each city's index, from pairs of one station's means of the same calendar month.

    Comparing January with January leaves out the seasons, and comparing a station with itself leaves
    out stations that open or close. The median over all pairs of years ignores odd years.
    """
    rows = index.where("station is not null and aqi_pm25 is not null")
    means = rows.groupBy("city", "station", F.month("date").alias("month"), F.year("date").alias("year")).agg(F.avg("aqi_pm25").alias("mean"))
    years = means.groupBy("city", "station", "month").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
    slopes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["year"] > a["year"]), lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"])
    )))
    pairs = years.select("city", "station", F.explode(slopes).alias("change"))
    stations = pairs.groupBy("city", "station").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("change") > 0).alias("rising"), F.count_if(F.col("change") < 0).alias("falling")
    )
    counts = stations.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("pairs").alias("n_pairs"), F.sum("rising").alias("n_rising"), F.sum("falling").alias("n_falling")
    )
    middle = medians(pairs, "city", "change").select(F.col("city").alias("_city"), F.col("median").alias("change_per_year"))
    return counts.join(middle, F.col("city").eqNullSafe(F.col("_city"))).drop("_city")
