"""The feature table after refreshes equals one built at once.  All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import feature_jobs
from fleetlens.sources import tables
from fleetlens.sources.feature_table import FeatureTable
from tests.builders import reading, readings_df


def rows(table):
    return sorted(map(tuple, table.collect()), key=lambda r: r[0])


def built(spark, readings, scratch):
    return rows(FeatureTable(spark, f"{scratch}/at-once").create(readings))


def some_readings():
    """A busy machine, sparse ones and readings without a machine over three weeks."""
    rng, out = random.Random(4), []
    for i in range(900):
        machine = rng.choice([1, 1, 1, 1, 2, 3, None])
        minute = rng.randrange(21 * 1440) if machine != 3 else rng.randrange(3) * 10 * 1440
        out.append(reading(i, f"M{machine}", machine, minute, rng.gauss(70, 9), rng.choice([None, 1.0, 2.0, 3.5]), output=float("nan")))
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_late_readings_correct_later_scores(spark, scratch, parts):
    given = some_readings()
    random.Random(parts).shuffle(given)
    table = FeatureTable(spark, f"{scratch}/table")
    table.create(readings_df(spark, given[:600]))
    step = 300 // parts
    for at in range(600, 900, step):
        late = given[at : at + step]
        table.refresh(readings_df(spark, late + late[:5] + given[:7]))  # with resends
    assert rows(table.read()) == built(spark, readings_df(spark, given), scratch)


def test_a_refresh_starts_an_empty_table_and_ignores_known_readings(spark, scratch):
    given = readings_df(spark, some_readings()[:80])
    table = FeatureTable(spark, f"{scratch}/table")
    assert table.create(given.limit(0)).count() == 0
    table.refresh(given)
    files = sorted(map(str, Path(table.root).rglob("*.parquet")))
    assert rows(table.refresh(given)) == built(spark, given, scratch)
    assert sorted(map(str, Path(table.root).rglob("*.parquet"))) == files


def test_only_days_with_new_scores_are_rewritten(spark, scratch):
    """100 readings a day: a late one changes the 49 that follow, on its day and the next at most."""
    given = [reading(i, "M", 1, i * 14, 60.0 + i % 7) for i in range(1000)] + [reading(5000 + i, "N", 2, i * 1440, 50.0 + i) for i in range(9)]
    table = FeatureTable(spark, scratch)
    table.create(readings_df(spark, given))
    files = lambda: {d.name: sorted(f.name for f in d.glob("*.parquet")) for d in Path(scratch).glob("event_date=*")}
    before = files()
    table.refresh(readings_df(spark, [reading(9999, "M", 1, 3 * 1440 + 1300, 99.0)]))
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"event_date=2024-03-04", "event_date=2024-03-05"}


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 4, 15), dt.datetime(2024, 3, 20)])
def test_refreshed_table_equals_the_built_one(spark, odd, cutoff):
    found = feature_jobs.refresh_feature_table(spark, odd, cutoff)
    expected = feature_jobs.feature_table(spark, odd).drop("row_index")
    assert found.columns == expected.columns
    assert rows(found) == rows(expected)
    assert found.count() == tables.raw_readings(spark, odd).agg(F.countDistinct("reading_id")).first()[0]
