"""Ingest, merge and export jobs for reading tables.

* ``ingest_sensor_readings`` reads raw full-layout readings under the
  declared schema, fails on a missing column, turns NaN into null, drops
  resent copies and sets aside rows with no machine in a quarantine table.
* ``ingest_compact_readings`` does the same checks for the compact layout,
  keeping every row (the layout has no key).
* ``ReadingsTable`` keeps a day-partitioned readings table current by
  merging arrival batches by reading_id, rewriting only the days a batch
  touches; merges are idempotent.
* ``export_readings_csv`` writes the full CSV layout at its fixed decimals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.numeric import fixed_decimal_string
from fleetlens.schema import COMPACT_REQUIRED, COMPACT_SCHEMA, COMPACT_SENSORS, READINGS_SCHEMA, SENSORS
from fleetlens.session import materialize
from fleetlens.sources.tables import clean_sensors

QUARANTINE_REASON = "missing machine_id"
#: Readings that one task of a merge sorts, about.
ROWS_IN_TASK = 1_000_000


def _file_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names stored in the files (reads only the footers or header)."""
    if fmt == "parquet":
        return spark.read.parquet(path).columns
    return spark.read.option("header", True).csv(path).columns


def check_columns(present: list[str], required, what: str) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, required, fmt: str = "parquet") -> DataFrame:
    """Read files under a declared schema after checking the required columns exist."""
    check_columns(_file_columns(spark, path, fmt), required, path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


@dataclass(frozen=True)
class IngestResult:
    readings: DataFrame
    quarantine: DataFrame


def ingest_sensor_readings(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> IngestResult:
    """Clean raw full-layout readings into ``target/readings`` and ``target/quarantine``.

    One row per reading_id either way.  Sensor nulls, unknown codes and
    out-of-range values are kept: cleaning them is other jobs' work.
    """
    raw = read_declared(spark, source, READINGS_SCHEMA, READINGS_SCHEMA.fieldNames(), fmt)
    unique = clean_sensors(raw.dropDuplicates(["reading_id"]))
    good = unique.where(F.col("machine_id").isNotNull())
    bad = unique.where(F.col("machine_id").isNull()).withColumn("reason", F.lit(QUARANTINE_REASON))
    good.write.mode("overwrite").parquet(f"{target}/readings")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return IngestResult(spark.read.parquet(f"{target}/readings"), spark.read.parquet(f"{target}/quarantine"))


def ingest_compact_readings(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Check and write compact-layout readings; every row is kept and NaN becomes null.

    fault_type stays text: the word None is a value, never a missing one.
    """
    raw = read_declared(spark, source, COMPACT_SCHEMA, COMPACT_REQUIRED, fmt)
    clean_sensors(raw, COMPACT_SENSORS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


class ReadingsTable:
    """A readings table at ``root``, partitioned by event day, kept current by merges on reading_id.

    A merge rewrites only the day partitions it touches: the days of the
    incoming rows and the days where their reading_ids are stored now.  Those
    partitions are read (dynamic partition pruning keeps the scan to them),
    rows whose id arrives again are dropped, the batch (one row per id) is
    added, and the result replaces just those partitions.  A resent or late
    row therefore lands exactly once, and merging the same batch again gives
    the same table.  Every rewritten day also gets one row without a reading_id,
    which reading skips: Spark replaces only partitions that receive rows, and a
    day whose last reading moved away must lose its old copy.  Replacing
    partitions is not atomic; keep a copy of the table if a merge may be cut off.
    """

    PARTITION = "event_date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField(self.PARTITION, T.DateType())])
        return self.spark.read.schema(schema).parquet(self.root).where(F.col("reading_id").isNotNull())

    def read(self) -> DataFrame:
        return self._stored().drop(self.PARTITION)

    def _with_day(self, rows: DataFrame, tasks: int) -> DataFrame:
        return rows.repartition(tasks, "reading_id").dropDuplicates(["reading_id"]).withColumn(self.PARTITION, F.to_date("timestamp"))

    def create(self, rows: DataFrame) -> DataFrame:
        """Write the table from rows, one per reading_id, replacing anything at the root."""
        self._with_day(rows, rows.count() // ROWS_IN_TASK + 1).write.mode("overwrite").partitionBy(self.PARTITION).parquet(self.root)
        return self.read()

    def located_days(self, ids: DataFrame) -> DataFrame:
        """The day partitions that hold a stored copy of any of ``ids`` (a reading may have moved day).

        Finding them reads the reading_id column of the whole table.  The scan
        is first narrowed to the batch's id range, given as literals so
        Parquet skips every row group whose id statistics lie outside it:
        where ids grow with arrival, only recent files are read, and a batch
        too large to broadcast shuffles only the rows in its range.
        """
        stored = self._stored()
        bounds = ids.agg(F.min("reading_id").alias("lo"), F.max("reading_id").alias("hi")).first()
        if bounds["lo"] is None:
            return stored.where(F.lit(False)).select(self.PARTITION)
        in_range = stored.where(F.col("reading_id").between(bounds["lo"], bounds["hi"]))
        return in_range.join(ids, "reading_id", "left_semi").select(self.PARTITION)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch by reading_id, rewriting only the day partitions it touches."""
        stored = self._stored()
        tasks = (stored.count() + batch.count()) // ROWS_IN_TASK + 1
        incoming = self._with_day(batch.select(*READINGS_SCHEMA.fieldNames()), tasks)
        ids = incoming.select("reading_id")
        touched = materialize(incoming.select(self.PARTITION).unionByName(self.located_days(ids)).distinct())
        current = stored.join(F.broadcast(touched), self.PARTITION, "left_semi")  # one row a day
        kept = current.repartition(tasks, "reading_id").join(ids, "reading_id", "left_anti")
        # Materialized before writing: the write replaces files this plan reads.
        merged = kept.unionByName(incoming.select(*stored.columns)).unionByName(touched, allowMissingColumns=True)
        merged = materialize(merged)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.PARTITION)
            .parquet(self.root)
        )
        return self.read()


#: White space around a name is part of it; quotes inside quoted text are doubled.
_KEEP_SPACE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_readings_csv(readings: DataFrame, target: str) -> None:
    """Write readings as a CSV folder with one header line in the full layout.

    Timestamps as yyyy-MM-dd HH:mm:ss, integers plain, temperature and
    output with 2 decimals and the other sensors with 3 (half to even); a
    null is an empty field.
    """
    decimals = {s: 2 if s in ("temperature_c", "output_rate_uph") else 3 for s in SENSORS}
    formatted = readings.select(
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col("machine_id").cast("string").alias("machine_id"),
        F.col("machine_name"),
        *[fixed_decimal_string(s, d).alias(s) for s, d in decimals.items()],
        F.col("fault_code").cast("string").alias("fault_code"),
        F.col("fault_flag").cast("string").alias("fault_flag"),
    )
    formatted.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""').options(**_KEEP_SPACE).csv(target)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back as text columns (empty fields as null)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    # A null value that no field holds: only then does Spark tell a quoted empty text from an empty field.
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("nullValue", "\0").options(**_KEEP_SPACE).csv(path)


CSV_COLUMNS = (
    "timestamp",
    "machine_id",
    "machine_name",
    "temperature_c",
    "vibration_mms",
    "pressure_bar",
    "current_a",
    "cycle_time_s",
    "output_rate_uph",
    "fault_code",
    "fault_flag",
)


def export_compact_csv(compact: DataFrame, target: str) -> None:
    """Write compact readings as a CSV folder with one header line (values as stored)."""
    formatted = compact.select(
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *[F.col(c) for c in COMPACT_SCHEMA.fieldNames() if c != "timestamp"],
    )
    formatted.write.mode("overwrite").option("header", True).options(**_KEEP_SPACE).csv(target)
