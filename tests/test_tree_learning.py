"""Trees learned from counts: the best splits, whatever the partitioning, with traffic that doesn't grow with the rows."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.operators.training import BoostParams, ForestParams


@pytest.fixture(scope="module")
def rows(spark):
    noisy = spark.range(3000).selectExpr("id as reading_id", "double(id * 7919 % 1000) as a", "double(id * 104729 % 97) as b")
    return noisy.selectExpr("*", "int(a + 2 * b > 800 or reading_id % 50 = 0) as y", "if(y = 1, 2.0D, 0.5D) as w").cache()


@pytest.mark.parametrize(("kind", "params"), [
    (training.forest_pipeline, ForestParams(num_trees=5, max_depth=4)),
    (training.boosted_pipeline, BoostParams(rounds=4, max_depth=3)),
], ids=["forest", "boosted"])
def test_trees_do_not_depend_on_partitioning(spark, rows, kind, params):
    found, shuffles = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (2, 7):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            # The scaler's sums depend on the order in their last digits.
            model = training.fit(kind(("a", "b"), "y", params), rows.repartition(n))
            scores = training.score(model, rows).orderBy("reading_id").select("probability").toPandas()["probability"]
            found.append(scores.to_numpy())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert np.allclose(found[0], found[1], atol=1e-9) and found[0].std() > 0.01


def test_one_boosted_split_is_a_newton_step(spark, rows):
    params = BoostParams(rounds=1, max_depth=1, subsampling_rate=1.0, feature_subset="1.0", step_size=0.5)
    model = training.fit(training.boosted_pipeline(("a", "b"), "y", params), rows)
    scored = training.score(model, rows).groupBy("probability").agg(F.sum(F.col("w") * (F.col("y") - 0.5)).alias("g"), F.sum(F.col("w") / 4).alias("h")).collect()
    assert len(scored) == 2
    for r in scored:
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-0.5 * r["g"] / (r["h"] + 1))), abs=1e-6)
    assert model.transform(rows).select(vector_to_array("_probability")[1]).distinct().count() == 2
