"""Physical plans of the main jobs: no Cartesian or nested-loop joins, no single-partition
exchanges, no Python in the row path, and scans that read only the columns they use."""

from __future__ import annotations

import re

import pytest

from airlake.operators.gapfill import archive_daily_means, hourly_daily_means
from airlake.plans import  jobs
from airlake.plans.daily_index import Lakehouse
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", [Lakehouse.build_index, lambda house: hourly_daily_means(house.feeds.hourly)])
def test_index_scans_read_only_used_columns(spark, table):
    plan = _plan(table(Lakehouse(spark, data_dir("sf0.001"))))
    for op in FORBIDDEN:
        assert op not in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans, plan
    for columns in scans:
        assert "landed_at" not in columns


def test_readings_are_parsed_before_they_are_averaged(spark):
    """A text parsed inside the aggregate is parsed for the sum and again for the count."""
    feeds = Lakehouse(spark, data_dir("sf0.001")).feeds
    for means in (hourly_daily_means(feeds.hourly), archive_daily_means(feeds.archive, feeds.aliases)):
        grouped = [line for line in _plan(means).splitlines() if "HashAggregate" in line]
        assert grouped and not [line for line in grouped if "RLIKE" in line]
