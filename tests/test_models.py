"""Model jobs at their full settings: quality floors, importances, persistence and scoring laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.plans import model_jobs


@pytest.fixture(scope="module")
def forest_run(spark, data_root):
    return model_jobs.run_fault_forest(spark, f"{data_root}/sf0.01")


def test_forest_quality_and_counts(forest_run):
    summary = forest_run.summary.first()
    assert summary["n_test"] == -(-(summary["n_train"] + summary["n_test"]) // 5)
    for metric in ("precision", "recall", "f1", "roc_auc", "rule_f1"):
        assert 0.0 <= summary[metric] <= 1.0
    assert summary["roc_auc"] >= 0.8
    assert summary["f1"] >= 0.7


def test_forest_importances(spark, forest_run):
    every = training.feature_importances(spark, forest_run.model, top=None).collect()
    assert len(every) == 11 and sum(r["importance"] for r in every) == pytest.approx(1.0)
    top = forest_run.importances.collect()
    assert [r["rank"] for r in top] == list(range(1, 7))
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_forest_round_trip_scores_identically(spark, forest_run, scratch):
    path = training.save_model(forest_run.model, f"{scratch}/forest")
    training.save_model(forest_run.model, path)
    loaded = training.load_model(spark, path)
    test = forest_run.split.where(F.col("is_test"))
    a = training.score(forest_run.model, test, "a").select("reading_id", "a")
    b = training.score(loaded, test, "b").select("reading_id", "b")
    joined = a.join(b, "reading_id")
    assert joined.count() == test.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0
    assert joined.where((F.col("a") < 0) | (F.col("a") > 1)).count() == 0


def test_scores_ignore_row_order(spark, forest_run):
    rows = forest_run.split.where(F.col("is_test"))
    a = training.score(forest_run.model, rows.repartition(1), "p").select("reading_id", "p")
    b = training.score(forest_run.model, rows.repartition(5).orderBy(F.rand(3)), "p").select("reading_id", "p")
    assert a.join(b.withColumnRenamed("p", "q"), "reading_id").where(F.col("p") != F.col("q")).count() == 0


def test_evaluate_saved_model_report(spark, forest_run, data_root):
    report = {r["class"]: r for r in model_jobs.evaluate_saved_model(spark, f"{data_root}/sf0.01").collect()}
    assert set(report) == {"Normal", "Fault", "accuracy", "macro avg", "weighted avg", "roc_auc"}
    assert report["Normal"]["support"] + report["Fault"]["support"] == report["accuracy"]["support"]
    assert 0.0 <= report["roc_auc"]["f1"] <= 1.0 and report["roc_auc"]["precision"] is None
