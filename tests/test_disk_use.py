"""What a job keeps on disk: no shuffle files of finished queries, and no score worked out twice."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.operators.training import ForestParams
from fleetlens.plans import model_jobs
from fleetlens.session import materialize, stored


def shuffle_files() -> set[str]:
    return set(glob.glob(f"{os.environ.get('SPARK_LOCAL_DIRS', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*.data"))


@pytest.mark.parametrize("keep", [materialize, lambda df: stored(df, "kept_sums")], ids=["checkpoint", "parquet"])
def test_kept_results_leave_no_shuffle_files(spark, keep):
    before = shuffle_files()
    sums = spark.range(20_000).groupBy((F.col("id") % 5_000).alias("k")).agg(F.sum("id").alias("s"))
    kept = keep(sums)
    for _ in range(50):
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left and kept.count() == 5_000 and kept.agg(F.sum("s")).first()[0] == sum(range(20_000))


def test_reports_on_machines_read_stored_scores(spark, tiny):
    split = model_jobs.compact_split(spark, tiny)
    model = model_jobs.fit_compact_model(split, "rf", forest=ForestParams(num_trees=3, max_depth=3))
    scores = model_jobs._machine_scores(model, split)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "UDF" not in plan
    expected = training.score(model, split, "p").groupBy("machine_name").agg(F.max("p")).collect()
    assert dict(map(tuple, scores.groupBy("machine_name").agg(F.max("p")).collect())) == dict(map(tuple, expected))
