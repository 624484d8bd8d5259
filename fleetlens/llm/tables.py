"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.session import new_output_dir


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as Parquet and return it read back.

    For results that several later steps read: compressed, pruned by column,
    and still there when an executor is lost.
    """
    folder = new_output_dir(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
