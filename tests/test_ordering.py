"""Distributed positions, quantiles and ROC area agree with brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.operators.ordering import exact_auc, exact_quantiles, row_positions

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None)
@given(values)
def test_positions_are_a_permutation_in_order(spark, xs):
    df = spark.createDataFrame([(i, i % 3, x) for i, x in enumerate(xs)], "id long, g long, x double")
    out = row_positions(df, ["x", "id"], ["g"], num_partitions=4).collect()
    for g in range(3):
        rows = sorted((r for r in out if r["g"] == g), key=lambda r: r["pos"])
        assert [r["pos"] for r in rows] == list(range(len(rows)))
        keys = [(r["x"] is not None, r["x"] if r["x"] is not None else 0, r["id"]) for r in rows]
        assert keys == sorted(keys)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 30).map(float), min_size=1, max_size=50))
def test_quantiles_match_numpy_linear(spark, xs):
    df = spark.createDataFrame([(i % 2, x) for i, x in enumerate(xs)], "g long, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"q1": 0.25, "q3": 0.75, "p95": 0.95}, ["g"]).collect()}
    for g in (0, 1):
        part = [x for i, x in enumerate(xs) if i % 2 == g]
        if not part:
            assert g not in got
            continue
        for name, q in (("q1", 0.25), ("q3", 0.75), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(float(np.quantile(part, q)), abs=1e-9)
        assert got[g]["n"] == len(part)


def test_quantile_of_textbook_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_quantiles(df, "x", {"p95": 0.95}, count_col=None).first()["p95"] == pytest.approx(8.95)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6).map(float)), min_size=1, max_size=40))
def test_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame(pairs, "y int, s double")
    got = exact_auc(df, "s", "y").first()["auc"]
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        assert got is None
        return
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_equals_mllib_unbinned_evaluator(spark, odd):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from fleetlens.plans import risk_jobs

    scored = risk_jobs.scored_readings(spark, odd).where(F.col("fault_flag").isNotNull())
    ours = risk_jobs.roc_auc(spark, odd).first()["auc"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC", numBins=0)
    theirs = evaluator.evaluate(scored.select("p", F.col("fault_flag").cast("double").alias("label")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_placed_rows_are_not_shuffled_again(spark):
    df = spark.range(500).selectExpr("id", "id % 3 as g", "double(id * 31 % 500) as x")
    plan = row_positions(df, ["x"], ["g"], num_partitions=4)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
