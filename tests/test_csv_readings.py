"""CSV files in either layout, read by their own headers.  All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetlens.sources import csv_readings

FULL = "timestamp,machine_id,machine_name,temperature_c,vibration_mms,pressure_bar,current_a,cycle_time_s,output_rate_uph,fault_code,fault_flag"
COMPACT = "timestamp,machine_id,temperature,pressure,operating_time,output_rate,failure,fault_type"
NOON = "2024-03-01 12:00:00"


def folder(scratch, **files):
    Path(scratch).mkdir(exist_ok=True)
    for name, text in files.items():
        Path(scratch, f"{name}.csv").write_text(text, newline="")
    return scratch


def test_files_of_a_folder_may_differ_in_layout_and_column_order(spark, scratch):
    one = folder(f"{scratch}/a b", one=f"{FULL}\n{NOON},1,Press,70.5,1,5,13,3.5,100,0,0\n{NOON},1,Press,70.5,1,5,13,3.5,100,0,0\n", none="",
                 other=f'fault_flag,extra,machine_name,temperature_c,pressure_bar,cycle_time_s,output_rate_uph,"timestamp"\r\n1,x,Drill,NaN,1e-3,,1.0E10,{NOON}\r\n')
    two = folder(f"{scratch}/two", one=f"{COMPACT}\n{NOON},Lathe,1,2,3,4,,None\n", bare=COMPACT)
    found = csv_readings.ingest_csv_readings(spark, [one, two], f"{scratch}/out")
    noon = dt.datetime(2024, 3, 1, 12)
    press = ("full", noon, "Press", 70.5, 5.0, 3.5, 100.0, 0)
    expected = [press, press, ("full", noon, "Drill", None, 0.001, None, 1e10, 1), ("compact", noon, "Lathe", 1.0, 2.0, 3.0, 4.0, None)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_text_keeps_everything_but_emptiness(spark, scratch):
    names = [" a ", "a,b", 'say "x"', "two\nlines", "a\r\nb", "None", "NULL", "NaN", "#1", "\\", "'", "é\t"]
    quoted = [n.replace('"', '""') for n in names]
    rows = "".join(f'{NOON},"{n}",1,2,3,4,0,"{n}"\n' for n in [*quoted, ""])
    data = csv_readings.read_readings(spark, folder(scratch, one=f"{COMPACT}\n{rows}{NOON},,1,2,3,4,0,\n"))["compact"]
    assert [r["fault_type"] or None for r in data.collect()] == [*names, None, None]
    assert [r["machine"] for r in csv_readings.common_readings(data, "compact").collect()] == [*names, None, None]


def test_missing_columns_and_folders_are_named(spark, scratch):
    for header, column in ((FULL.replace("temperature_c,", ""), "temperature_c"), (COMPACT.replace(",failure", ""), "failure"), ("a,b", "timestamp")):
        with pytest.raises(ValueError, match=f"lacks the column {column}"):
            csv_readings.read_readings(spark, folder(f"{scratch}/{column}", one=f"{header}\n"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_readings.ingest_csv_readings(spark, [f"{scratch}/none"], f"{scratch}/out")
