"""Sensor readings from CSV files in either layout, each file read by its own header."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schema import COMPACT_SCHEMA, COMPACT_SENSORS, FULL_TO_COMPACT, READINGS_SCHEMA
from fleetlens.sources.tables import clean_sensors

#: For each layout: the columns that it declares, the one that names the machine, and how its columns are renamed.
LAYOUTS = {
    "full": (READINGS_SCHEMA, "machine_name", FULL_TO_COMPACT),
    "compact": (COMPACT_SCHEMA, "machine_id", {c: c for c in (*COMPACT_SENSORS, "failure")}),
}
_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by the column names in their first line; empty files are left out."""
    lines = spark.read.text(folder).select("value", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"), "_metadata.file_path")
    firsts = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect():
        names = next(csv.reader([row["header"].lstrip("\ufeff")]), [])
        found.setdefault(tuple(names), []).extend(map(unquote, row["files"]))
    return found


def layout_of(header: Sequence[str], where: str) -> str:
    """The layout that shares the most columns with a header; fails, naming the column, if one that every job needs is missing."""
    shared = {name: len(set(header) & set(schema.fieldNames())) for name, (schema, *_) in LAYOUTS.items()}
    layout = max(shared, key=shared.get)
    _, machine, renamed = LAYOUTS[layout]
    missing = [c for c in ("timestamp", machine, *renamed) if c not in header]
    if missing:
        raise ValueError(f"{where} lacks the column {missing[0]} of the {layout} layout; it has {', '.join(header)}")
    return layout


def read_readings(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows of a CSV folder by layout (``full``, ``compact``), under their declared types.

    Columns are found by name, whatever their order in a file; those that the layout doesn't declare are left
    out, and declared ones that a file lacks are null.  Quoted text keeps white space, commas,
    quotes and line breaks.  An empty field is null.  A missing folder is an error.
    """
    found: dict[str, list[DataFrame]] = {}
    for header, files in files_by_header(spark, folder).items():
        layout = layout_of(header, files[0])
        declared = {f.name: f for f in LAYOUTS[layout][0].fields}
        own = T.StructType([declared.get(name, T.StructField(f"{name}_{i}", T.StringType())) for i, name in enumerate(header)])
        rows = spark.read.schema(own).options(**_OPTIONS).csv(files)
        found.setdefault(layout, []).append(rows.select(*(F.col(n) if n in header else F.lit(None).cast(f.dataType).alias(n) for n, f in declared.items())))
    return {layout: reduce(DataFrame.unionByName, parts) for layout, parts in found.items()}


def common_readings(rows: DataFrame, layout: str) -> DataFrame:
    """Readings of a layout under the names that both share; NaN and empty names become null."""
    _, machine, renamed = LAYOUTS[layout]
    named = rows.select(F.lit(layout).alias("layout"), "timestamp", F.nullif(machine, F.lit("")).alias("machine"), *(F.col(c).alias(n) for c, n in renamed.items()))
    return clean_sensors(named, COMPACT_SENSORS)


def ingest_csv_readings(spark: SparkSession, folders: Sequence[str], target: str) -> DataFrame:
    """Load CSV folders into one table of readings at ``target``, one row for each CSV row."""
    parts = [common_readings(rows, layout) for folder in folders for layout, rows in read_readings(spark, folder).items()]
    if not parts:
        raise ValueError(f"no readings in {', '.join(folders)}")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
