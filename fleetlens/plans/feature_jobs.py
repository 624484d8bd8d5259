"""Feature jobs: each reads a folder of tables and returns one feature DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import features
from fleetlens.schema import READINGS_SCHEMA, SENSORS
from fleetlens.session import new_output_dir
from fleetlens.sources import tables
from fleetlens.sources.feature_table import FeatureTable


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ratio features of each reading."""
    out = features.ratio_features(tables.readings(spark, tables_dir, SENSORS))
    return out.select("reading_id", "temp_vib_ratio", "power_approx", "efficiency_index")


def compact_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two ratio features of each compact reading (every row kept)."""
    out = features.compact_features(tables.compact_readings(spark, tables_dir))
    return out.select("timestamp", "machine_id", "temp_press_ratio", "efficiency")


def live_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of readings scored without history: ratios, and both z-scores 0."""
    readings = tables.readings(spark, tables_dir, SENSORS)
    out = features.live_features(readings)
    return out.select("reading_id", "temp_vib_ratio", "power_approx", "efficiency_index", "temp_zscore", "vib_zscore")


def clamp_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor clipped into its plausible range."""
    out = features.clamp_sensors(tables.readings(spark, tables_dir, SENSORS))
    return out.select(
        "reading_id", "temperature_c", "vibration_mms", "pressure_bar", "current_a", "cycle_time_s", "output_rate_uph"
    )


def rolling_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and vibration z-scores against each machine's last 50 readings in time order."""
    columns = ["timestamp", "machine_id", "temperature_c", "vibration_mms"]
    out = features.rolling_zscores(tables.readings(spark, tables_dir, columns))
    return out.select("reading_id", "machine_id", "temp_zscore", "vib_zscore")


def order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact readings numbered from 0 in full sort order."""
    return features.order_compact_readings(tables.compact_readings(spark, tables_dir))


def normalize_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-layout readings under compact column names."""
    columns = ["timestamp", "machine_id", "temperature_c", "pressure_bar", "cycle_time_s", "output_rate_uph", "fault_flag"]
    return features.normalize_layout(tables.readings(spark, tables_dir, columns))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table every model and report starts from (not written)."""
    columns = [c for c in READINGS_SCHEMA.fieldNames() if c != "ingested_at"]
    return features.build_feature_table(tables.readings(spark, tables_dir, columns))


def build_feature_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the feature table as Parquet and return it read back from storage.

    Reading the written table back cuts the lineage: later models and
    reports start from stored features instead of re-running the windows.
    """
    target = output_dir or new_output_dir(spark, "feature_table")
    feature_table(spark, tables_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def refresh_feature_table(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2024, 4, 15), root: str | None = None
) -> DataFrame:
    """Write the feature table of the readings ingested before the cutoff, then bring it up to date with the later ones."""
    raw = tables.raw_readings(spark, tables_dir)
    table = FeatureTable(spark, root or new_output_dir(spark, "current_features"))
    table.create(raw.where(F.col("ingested_at") < F.lit(cutoff)))
    return table.refresh(raw.where(F.col("ingested_at") >= F.lit(cutoff)))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete reading as its ordered eleven-feature array and label."""
    return features.assemble_features(feature_table(spark, tables_dir))


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule baseline per reading: 1 when any safety threshold is broken, else 0."""
    from fleetlens.functions.rules import rule_fires

    readings = tables.readings(spark, tables_dir, SENSORS)
    return readings.select("reading_id", rule_fires().cast("int").alias("rule_flag"))
