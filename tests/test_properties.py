"""Properties: cities do not affect each other, backfill keeps every row, parsing matches its rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlake.functions.text import clean_reading, plain_number
from airlake.operators.cleaning import daily_city
from airlake.operators.gapfill import archive_daily_means, hourly_daily_means
from airlake.plans import daily_index as di
from airlake.sources.tables import Feeds
from tests.helpers import canonical_rows, data_dir


def _rows(df):
    return canonical_rows(df.toPandas())


def test_a_city_index_does_not_depend_on_other_cities(spark):
    folder = data_dir("sf0.001")
    house = di.Lakehouse(spark, folder)
    f = house.feeds
    city = f.daily.select(daily_city(f.daily).alias("c")).groupBy("c").count().orderBy(F.desc("count")).first()["c"]
    alone = f.daily.where(daily_city(f.daily) == city)
    means = hourly_daily_means(f.hourly), archive_daily_means(f.archive, f.aliases)
    whole = di.silver_daily_index(f.daily, *means, house.bands).where(F.col("city") == city)
    single = di.silver_daily_index(alone, *means, house.bands)
    assert _rows(whole) == _rows(single)


def test_index_does_not_depend_on_input_partitioning(spark):
    folder = data_dir("odd")
    house = di.Lakehouse(spark, folder)
    f = house.feeds
    base = di.silver_daily_index(
        f.daily, hourly_daily_means(f.hourly), archive_daily_means(f.archive, f.aliases), house.bands
    )
    shuffled = di.silver_daily_index(
        f.daily.repartition(13),
        hourly_daily_means(f.hourly.repartition(5)),
        archive_daily_means(f.archive.repartition(3), f.aliases),
        house.bands,
    )
    assert _rows(base) == _rows(shuffled)


def test_backfill_keeps_rows_and_daily_values(spark):
    folder = data_dir("odd")
    feeds = Feeds(spark, folder)
    filled = di.backfill_cascade(
        feeds.daily, hourly_daily_means(feeds.hourly), archive_daily_means(feeds.archive, feeds.aliases)
    )
    dated = di.dated_daily(feeds.daily)
    assert filled.count() == dated.count()
    kept = filled.where(F.col("source") == "daily").groupBy("pm25").count()
    daily_values = dated.where(F.col("pm25").isNotNull()).groupBy("pm25").count()
    assert _rows(kept) == _rows(daily_values)


def _plain(text):
    if text is None or not re.fullmatch(r"[0-9]*\.?[0-9]+", text):
        return None
    return float(text)


def _half_up(text):
    v = _plain(text)
    if v is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(text).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


READING_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE ,NA\n", max_size=8),
    st.from_regex(r"[0-9]{0,4}\.?[0-9]{1,3}", fullmatch=True),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(READING_TEXT, min_size=50, max_size=200))
def test_reading_parsing_matches_its_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(plain_number(F.col("v")).alias("n"), clean_reading(F.col("v")).alias("r")).collect()
    assert [r["n"] for r in got] == [_plain(t) for t in texts]
    assert [r["r"] for r in got] == [_half_up(t) for t in texts]
