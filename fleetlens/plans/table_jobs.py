"""Table jobs: ingest, merge and export, each writing under the work folder and returning the result read back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_output_dir
from fleetlens.sources import csv_readings, ingest, tables
from fleetlens.sources.daily_summary import DailySummary

DEFAULT_CUTOFF = dt.datetime(2024, 4, 15)


def ingest_sensor_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean the raw readings into a readings table (quarantine written beside it)."""
    out = target or new_output_dir(spark, "ingest_sensor_readings")
    return ingest.ingest_sensor_readings(spark, tables.table_path(tables_dir, "sensor_readings"), out).readings


def ingest_compact_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "ingest_compact_readings")
    return ingest.ingest_compact_readings(spark, tables.table_path(tables_dir, "compact_readings"), out)


def upsert_readings(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Build the table from rows ingested before the cutoff, then merge the later arrivals into it."""
    raw = tables.raw_readings(spark, tables_dir)
    table = ingest.ReadingsTable(spark, root or new_output_dir(spark, "readings_table"))
    table.create(raw.where(F.col("ingested_at") < F.lit(cutoff)))
    return table.merge(raw.where(F.col("ingested_at") >= F.lit(cutoff)))


def refresh_daily_summary(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Write the daily summary of the readings ingested before the cutoff, then bring it up to date with the later ones."""
    raw = tables.raw_readings(spark, tables_dir)
    summary = DailySummary(spark, root or new_output_dir(spark, "daily_summary"))
    summary.create(raw.where(F.col("ingested_at") < F.lit(cutoff)))
    return summary.refresh(raw.where(F.col("ingested_at") >= F.lit(cutoff)))


def ingest_csv_readings(spark: SparkSession, folders: Sequence[str], target: str | None = None) -> DataFrame:
    """Load CSV folders in either layout into one table of readings under common names."""
    out = target or new_output_dir(spark, "csv_readings")
    return csv_readings.ingest_csv_readings(spark, folders, out)


def export_readings_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export the readings as CSV and return the exported rows read back as text."""
    out = target or new_output_dir(spark, "readings_csv")
    ingest.export_readings_csv(tables.readings(spark, tables_dir, ingest.CSV_COLUMNS), out)
    return ingest.read_exported_csv(spark, out)


def ingest_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The readings the ingest job sets aside (no machine_id), one per reading_id, with the reason."""
    out = target or new_output_dir(spark, "ingest_sensor_readings")
    return ingest.ingest_sensor_readings(spark, tables.table_path(tables_dir, "sensor_readings"), out).quarantine
