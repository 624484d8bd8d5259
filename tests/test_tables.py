"""Ingest, merge and export jobs: schema checks, quarantine, idempotent merges, CSV round trip."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.operators import features
from fleetlens.plans import table_jobs
from fleetlens.schema import SENSORS
from fleetlens.sources import csv_readings, ingest, tables
from tests.builders import reading, readings_df


def test_ingest_quarantines_rows_without_machine(spark, odd, scratch):
    result = ingest.ingest_sensor_readings(spark, tables.table_path(odd, "sensor_readings"), scratch)
    raw = tables.raw_readings(spark, odd)
    distinct = raw.select("reading_id").distinct().count()
    good, bad = result.readings, result.quarantine
    assert good.count() + bad.count() == distinct
    assert good.where(F.col("machine_id").isNull()).count() == 0
    assert bad.where(F.col("reason") != ingest.QUARANTINE_REASON).count() == 0
    assert good.where(F.isnan("temperature_c")).count() == 0


def test_ingest_fails_naming_a_missing_column(spark, tiny, scratch):
    raw = tables.raw_readings(spark, tiny).drop("pressure_bar")
    raw.write.parquet(f"{scratch}/in")
    with pytest.raises(ValueError, match="pressure_bar"):
        ingest.ingest_sensor_readings(spark, f"{scratch}/in", f"{scratch}/out")


def test_compact_ingest_keeps_none_text_and_every_row(spark, odd, scratch):
    out = table_jobs.ingest_compact_readings(spark, odd, f"{scratch}/compact")
    assert out.count() == tables.read_table(spark, odd, "compact_readings").count()
    assert out.where(F.col("fault_type") == "None").count() > 0


def test_normalize_layout_names_the_missing_column(spark, tiny):
    with pytest.raises(ValueError, match="cycle_time_s"):
        features.normalize_layout(tables.readings(spark, tiny).drop("cycle_time_s"))


def test_merge_lands_each_reading_once_and_is_idempotent(spark, scratch):
    first = [reading(i, "M", 1, output=float(i)) for i in range(1, 6)]
    table = ingest.ReadingsTable(spark, f"{scratch}/table")
    table.create(readings_df(spark, first))
    batch = readings_df(spark, [reading(3, "M", 1, output=33.0), reading(9, "M", 1, output=9.0), reading(9, "M", 1, output=9.0)])
    once = sorted(map(tuple, table.merge(batch).collect()))
    twice = sorted(map(tuple, table.merge(batch).collect()))
    assert once == twice
    assert [r[0] for r in once] == [1, 2, 3, 4, 5, 9]
    assert {r[0]: r[9] for r in once}[3] == 33.0


def test_upsert_equals_distinct_input_whatever_the_cutoff(spark, tiny):
    expected = tables.raw_readings(spark, tiny).dropDuplicates(["reading_id"]).count()
    for cutoff in (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 15), dt.datetime(2030, 1, 1)):
        out = table_jobs.upsert_readings(spark, tiny, cutoff)
        assert out.count() == expected
        assert out.select("reading_id").distinct().count() == expected


def test_csv_export_round_trip(spark, odd, scratch):
    target = f"{scratch}/csv"
    readings = tables.readings(spark, odd)
    ingest.export_readings_csv(readings, target)
    text = ingest.read_exported_csv(spark, target)
    assert text.count() == readings.count()
    assert text.where(F.col("temperature_c") == "null").count() == 0
    assert text.where(F.col("temperature_c").isNotNull() & ~F.col("temperature_c").rlike(r"^-?\d+\.\d{2}$")).count() == 0
    assert text.where(F.col("pressure_bar").isNotNull() & ~F.col("pressure_bar").rlike(r"^-?\d+\.\d{3}$")).count() == 0
    headers = [line for line in spark.read.text(target).collect() if line[0].startswith("timestamp,")]
    part_files = spark.read.text(target).select(F.input_file_name()).distinct().count()
    assert len(headers) == part_files
    back = csv_readings.read_readings(spark, target)["full"]
    decimals = {c: 2 if c in ("temperature_c", "output_rate_uph") else 3 for c in SENSORS}

    def expected(row):
        vals = [None if row[c] is None else float(Decimal(repr(row[c])).quantize(Decimal(1).scaleb(-d), ROUND_HALF_EVEN))
                for c, d in decimals.items()]
        return (row["timestamp"].replace(microsecond=0), row["machine_id"], row["machine_name"], *vals, row["fault_code"], row["fault_flag"])

    def parsed(row):
        return (row["timestamp"], row["machine_id"], row["machine_name"], *[row[c] for c in decimals], row["fault_code"], row["fault_flag"])

    assert Counter(map(parsed, back.collect())) == Counter(map(expected, readings.collect()))


def test_layout_is_detected_from_the_header(spark, tiny, scratch):
    full = tables.readings(spark, tiny, ingest.CSV_COLUMNS)
    ingest.export_readings_csv(full, f"{scratch}/full")
    compact = tables.compact_readings(spark, tiny)
    ingest.export_compact_csv(compact, f"{scratch}/compact")
    read_full = csv_readings.read_readings(spark, f"{scratch}/full")["full"]
    read_compact = csv_readings.read_readings(spark, f"{scratch}/compact")["compact"]
    assert "temperature_c" in read_full.columns and read_full.count() == full.count()
    assert dict(read_full.dtypes)["timestamp"] == "timestamp_ntz"
    assert "operating_time" in read_compact.columns and read_compact.count() == compact.count()
    assert read_compact.where(F.col("fault_type") == "None").count() == compact.where(F.col("fault_type") == "None").count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_readings.read_readings(spark, f"{scratch}/does-not-exist")


def test_merge_rewrites_only_touched_days(spark, scratch):
    day = 24 * 60
    first = [reading(i, "M", 1, minute=(i % 3) * day + i, output=float(i)) for i in range(1, 31)]
    table = ingest.ReadingsTable(spark, f"{scratch}/table")
    table.create(readings_df(spark, first))

    def files_by_day():
        files = spark.read.parquet(f"{scratch}/table").select("event_date", F.input_file_name().alias("f")).distinct()
        return {r["event_date"]: r["f"] for r in files.collect()}

    before = files_by_day()
    # Reading 3 lives on day 0 and is resent as is; reading 4 (day 1) moves to day 0.
    batch = [reading(3, "M", 1, minute=(3 % 3) * day + 3, output=3.0), reading(4, "M", 1, minute=10, output=44.0)]
    merged = table.merge(readings_df(spark, batch))
    after = files_by_day()
    untouched = [d for d in before if d.day == 3]
    assert untouched and all(before[d] == after[d] for d in untouched)
    rows = {r["reading_id"]: r for r in merged.collect()}
    assert len(rows) == 30 and merged.count() == 30
    assert rows[4]["output_rate_uph"] == 44.0 and rows[4]["timestamp"].day == 1


def test_located_days_reads_only_the_batch_id_range(spark, scratch):
    from tests.test_plans import plan_text

    day = 24 * 60
    table = ingest.ReadingsTable(spark, f"{scratch}/table")
    table.create(readings_df(spark, [reading(i, "M", 1, minute=(i % 3) * day + i, output=1.0) for i in range(1, 31)]))
    ids = spark.createDataFrame([(4,), (7,), (None,)], "reading_id long")
    days = sorted(r[0].day for r in table.located_days(ids).distinct().collect())
    assert days == [2]
    plan = plan_text(table.located_days(ids))
    assert "GreaterThanOrEqual(reading_id,4)" in plan and "LessThanOrEqual(reading_id,7)" in plan
    no_ids = spark.createDataFrame([(None,)], "reading_id long")
    assert table.located_days(no_ids).count() == 0
    assert table.located_days(no_ids.where(F.lit(False))).count() == 0


def test_a_reading_that_leaves_its_day_empty_moves_instead_of_doubling(spark, scratch):
    table = ingest.ReadingsTable(spark, f"{scratch}/moving")
    table.create(readings_df(spark, [reading(1, minute=0), reading(2, minute=3 * 1440)]))
    merged = table.merge(readings_df(spark, [reading(1, minute=5 * 1440, temperature=80.0)]))
    assert sorted((r["reading_id"], r["temperature_c"]) for r in merged.collect()) == [(1, 80.0), (2, 75.0)]


def test_exported_names_keep_their_white_space_and_emptiness(spark, scratch):
    names = [" Press_1", "Press_2 ", "", None, 'a "b", c', "two\nlines", "back\\"]
    ingest.export_readings_csv(readings_df(spark, [reading(i, machine_name=n) for i, n in enumerate(names)]), f"{scratch}/csv")
    back = ingest.read_exported_csv(spark, f"{scratch}/csv").orderBy("timestamp").collect()
    assert [r["machine_name"] for r in back] == names


def test_tasks_of_a_merge_hold_a_bounded_number_of_readings(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_IN_TASK", 10, raising=False)
    table = ingest.ReadingsTable(spark, f"{scratch}/many")
    table.create(readings_df(spark, [reading(i) for i in range(100)]))
    merged = table.merge(readings_df(spark, [reading(i, output=1.0) for i in range(50, 150)]))
    assert merged.select(F.input_file_name()).distinct().count() > 5  # all of one day: a file for each task
    assert sorted((r["reading_id"], r["output_rate_uph"]) for r in merged.collect()) == [(i, 100.0 if i < 50 else 1.0) for i in range(150)]
