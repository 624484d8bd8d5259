"""Prepare a document corpus for training: a sequence of stages, each on all that the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import stages
from fleetlens.session import new_output_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_copies),
    ("secrets", stages.mask_secrets),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized corpus of the ``documents`` table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
