"""Reading the fleet's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of parts).  The
readers apply the cleaning every report relies on:

* readings and payloads carry resent copies; rows sharing the key are
  identical, so one row per key is kept (a hash aggregate keyed by the
  reading: no hot partition even when one machine dominates);
* a NaN sensor is turned into null, so a NaN never passes a threshold test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import nan_to_null
from fleetlens.schema import COMPACT_SCHEMA, COMPACT_SENSORS, SENSORS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (or the file's own for other tables)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def clean_sensors(df: DataFrame, sensors=SENSORS) -> DataFrame:
    """NaN becomes null in every sensor column present."""
    present = [s for s in sensors if s in df.columns]
    return df.withColumns({s: nan_to_null(s) for s in present})


def unique_readings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per reading_id with the given columns (all by default), NaN sensors as null.

    Resent copies are identical, so the distinct rows of (reading_id,
    columns) are the readings.  A distinct is a hash aggregate on the
    projected columns: only those columns are read and shuffled, and filters
    on any of them are pushed below it, into the Parquet scan.
    """
    wanted = list(dict.fromkeys(["reading_id", *(columns if columns is not None else df.columns)]))
    return clean_sensors(df.select(*wanted).distinct())


def readings(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The full-layout readings, each reading_id once, NaN as null; optionally only some columns."""
    return unique_readings(read_table(spark, tables_dir, "sensor_readings"), columns)


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-layout readings exactly as stored, copies included."""
    return read_table(spark, tables_dir, "sensor_readings")


def compact_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact-layout readings, every row (the layout has no key), NaN as null."""
    df = read_table(spark, tables_dir, "compact_readings")
    return clean_sensors(df, COMPACT_SENSORS).select(*COMPACT_SCHEMA.fieldNames())


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged model scores, each (reading_id, model_version) once."""
    return read_table(spark, tables_dir, "prediction_log").dropDuplicates(["reading_id", "model_version"])


def scores(spark: SparkSession, tables_dir: str, model_version: str = "fm-2024.04") -> DataFrame:
    """One model version's non-null scores: reading_id and p, each reading once."""
    log = read_table(spark, tables_dir, "prediction_log")
    return (
        log.where((F.col("model_version") == model_version) & F.col("fault_probability").isNotNull())
        .select("reading_id", F.col("fault_probability").alias("p"))
        .dropDuplicates(["reading_id"])
    )


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received payloads, each payload_id once (resent copies are identical rows)."""
    return read_table(spark, tables_dir, "payloads").distinct()


def machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "machines")


def fault_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fault_codes")


def repair_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repair_advice").dropDuplicates(["fault_type", "step"])
