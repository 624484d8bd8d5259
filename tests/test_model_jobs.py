"""Jobs that fit or use models, with small models on the smallest tables, and the approximate reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.operators.training import BoostParams, ForestParams
from fleetlens.plans import fleet_reports, model_jobs
from fleetlens.schema import COMPACT_FEATURES
from fleetlens.sources import tables

SMALL = {"forest": ForestParams(num_trees=12, max_depth=5), "boost": BoostParams(rounds=12, max_depth=3)}


def f1(rows):
    tp, wrong = sum(r["y"] and r["prediction"] for r in rows), sum(r["y"] != r["prediction"] for r in rows)
    return 2 * tp / (2 * tp + wrong)


def labelled(spark, tiny, scores):
    labels = tables.readings(spark, tiny, ["fault_flag"]).select("reading_id", F.col("fault_flag").alias("y"))
    return scores.join(labels, "reading_id").collect()


def test_logistic_model_is_at_the_minimum_of_its_weighted_loss(spark, tiny):
    split = model_jobs.compact_split(spark, tiny)
    model = model_jobs.fit_compact_model(split, "lr")
    train = training.with_weights(split.where("not is_test"), "failure")
    rows = model.stages[1].transform(model.stages[0].transform(train)).select(vector_to_array("_features").alias("x"), "failure", "w").collect()
    x, y, w = (np.array([r[i] for r in rows], float) for i in range(3))
    assert np.allclose(x.mean(0), 0) and np.allclose(x.std(0, ddof=1), 1) and x.shape[1] == len(COMPACT_FEATURES)
    assert w[y == 1].sum() == pytest.approx(w[y == 0].sum()) == pytest.approx(len(rows) / 2)
    fitted = model.stages[2]
    miss = w * (1 / (1 + np.exp(-(x @ fitted.coefficients.toArray() + fitted.intercept))) - y)
    assert np.abs(miss @ x + fitted.coefficients.toArray()).max() < 1e-2 * len(rows) ** 0.5 and abs(miss.sum()) < 1e-2 * len(rows) ** 0.5


def test_more_boosting_rounds_fit_better(spark, tiny):
    split, loss = model_jobs.compact_split(spark, tiny), []
    for rounds in (2, 12):
        scored = training.score(model_jobs.fit_compact_model(split, "xgb", boost=BoostParams(rounds=rounds, max_depth=3)), split.where("not is_test"))
        right = F.when(F.col("failure") == 1, 10 * F.log("probability")).otherwise(F.log(1 - F.col("probability")))  # faults weigh 10
        loss.append(-scored.agg(F.avg(right)).first()[0])
    assert loss[1] < loss[0]


def near_rank(values, found, q, slack):
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    return low <= high and low - slack <= q * len(values) <= high + slack


def test_approximate_quantiles_keep_their_rank_error(spark, tiny):
    readings = tables.readings(spark, tiny, ["machine_name", "temperature_c", "output_rate_uph"]).toPandas()
    output = np.sort(readings["output_rate_uph"].dropna())
    assert near_rank(output, fleet_reports.approx_fleet_capacity(spark, tiny).first()["p95"], 0.95, 0.01 * len(output))
    groups = {m: np.sort(g.dropna()) for m, g in readings.groupby("machine_name")["temperature_c"]}
    found = fleet_reports.approx_sensor_quartiles(spark, tiny).collect()
    assert {r["machine_name"] for r in found} == {m for m, g in groups.items() if len(g)}
    for r in found:
        values = groups[r["machine_name"]]
        assert r["n"] == len(values)
        assert all(near_rank(values, r[c], q, 0.01 * len(values) + 1) for c, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
