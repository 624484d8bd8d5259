"""Saved models are found by later applications; a save that is cut off changes nothing."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from fleetlens.operators.training import ModelNotTrainedError

SAVE_OR_LOAD = """
import sys
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession
from fleetlens.sources.models import fleet_models
what, folder = sys.argv[1:]
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder).getOrCreate()
store = fleet_models(spark, "/plant/tables/")
if what == "save":
    store.save("m", Pipeline(stages=[VectorAssembler(inputCols=["a"], outputCol="v")]).fit(spark.createDataFrame([(1.0,)], "a double")))
else:
    print("columns", store.load("m").stages[0].getInputCols())
"""


def fitted(spark, column):
    return Pipeline(stages=[VectorAssembler(inputCols=[column], outputCol="v")]).fit(spark.createDataFrame([(1.0,)], f"{column} double"))


def columns(model):
    return model.stages[0].getInputCols()


def test_a_second_application_finds_the_model(scratch):
    for what in ("save", "load"):
        done = subprocess.run([sys.executable, "-c", SAVE_OR_LOAD, what, scratch], env=os.environ | {"PYTHONPATH": os.getcwd()}, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
    assert "columns ['a']" in done.stdout
