"""The daily summary after refreshes equals one of all readings."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import fleet
from fleetlens.plans import table_jobs
from fleetlens.sources import tables
from fleetlens.sources.daily_summary import DailySummary
from tests.builders import reading, readings_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 4, 15), dt.datetime(2024, 3, 9), dt.datetime(2000, 1, 1)])
def test_refreshed_summary_equals_one_of_all_readings(spark, odd, cutoff, scratch):
    found = table_jobs.refresh_daily_summary(spark, odd, cutoff, scratch)
    readings = tables.readings(spark, odd).withColumn("day", F.to_date("timestamp"))
    days = readings.withColumn("machine_name", F.struct("machine_name", "day")).where("machine_name.machine_name is not null")
    counts = days.groupBy("machine_name").agg(F.count("*").alias("n_readings"))
    expected = fleet.machine_summary(days).join(counts, "machine_name").withColumn("fault_count", F.coalesce("fault_count", F.lit(0)))
    assert rows(found) == rows(expected.select("machine_name.*", *found.columns[2:]))
    assert rows(DailySummary(spark, scratch).machine_summary()) == rows(fleet.machine_summary(readings))


def test_days_without_new_readings_stay_untouched(spark, scratch):
    """Made-up readings of four days."""
    summary = DailySummary(spark, scratch)
    given = [reading(i, "M", 1, i * 700, fault_flag=None if i == 2 else i % 2) for i in range(8)]
    first = rows(summary.create(readings_df(spark, given)))
    files = lambda: {d.name: sorted(f.name for f in d.glob("*.parquet")) for d in Path(summary.sums.root).glob("event_date=*")}
    before = files()
    assert rows(summary.refresh(readings_df(spark, given[:3]))) == first and files() == before
    late = [reading(9, "M", 1, 1500, fault_flag=1), reading(10, None, None, 1501), given[0]]
    assert len(rows(summary.refresh(readings_df(spark, late)))) == len(first)
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"event_date=2024-03-02"}
