"""Small hand-built reading tables for unit tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetlens.schema import READINGS_SCHEMA

BASE_TIME = dt.datetime(2024, 3, 1)


def reading(
    reading_id,
    machine_name="M",
    machine_id=1,
    minute=None,
    temperature=75.0,
    vibration=1.5,
    pressure=5.0,
    current=13.0,
    cycle=3.5,
    output=100.0,
    fault_flag=0,
    fault_code=None,
):
    ts = BASE_TIME + dt.timedelta(minutes=reading_id if minute is None else minute)
    code = fault_code if fault_code is not None else (1 if fault_flag == 1 else (0 if fault_flag == 0 else None))
    return (
        reading_id,
        ts,
        machine_id,
        machine_name,
        temperature,
        vibration,
        pressure,
        current,
        cycle,
        output,
        code,
        fault_flag,
        ts + dt.timedelta(seconds=30),
    )


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)
