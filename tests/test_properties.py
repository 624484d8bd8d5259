"""Laws that hold for any input: order and partitioning do not matter, bounds hold on dirty data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetlens.operators import features, fleet
from fleetlens.plans import fleet_reports, risk_jobs
from fleetlens.sources import tables
from tests.compare import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_ignore_row_order_and_partitioning(spark, odd):
    readings = tables.readings(spark, odd)
    shuffled = readings.repartition(13).orderBy(F.rand(7)).repartition(5)
    for op in (fleet.machine_summary, fleet.fleet_kpis, fleet.output_timeseries):
        ok, why = same_rows(_rows(op(readings)), _rows(op(shuffled)))
        assert ok, f"{op.__name__}: {why}"


def test_rolling_zscores_ignore_row_order(spark, odd):
    readings = tables.readings(spark, odd, ["timestamp", "machine_id", "temperature_c", "vibration_mms"])
    shuffled = readings.repartition(11).orderBy(F.rand(3))
    cols = ["reading_id", "temp_zscore", "vib_zscore"]
    a = features.rolling_zscores(readings).select(*cols)
    b = features.rolling_zscores(shuffled, block_rows=97).select(*cols)
    ok, why = same_rows(_rows(a), _rows(b), tol=1e-12)
    assert ok, why
    bound = 49 / math.sqrt(50) + 1e-9
    assert a.where((F.abs("temp_zscore") > bound) | (F.abs("vib_zscore") > bound)).count() == 0


def test_oee_and_rates_stay_in_bounds_on_dirty_tables(spark, odd):
    oee = fleet_reports.oee_report(spark, odd)
    assert oee.where((F.col("oee_pct") < 0) | (F.col("oee_pct") > 100)).count() == 0
    assert oee.where((F.col("availability") < 0.5) | (F.col("availability") > 1)).count() == 0
    summary = fleet_reports.machine_summary(spark, odd)
    assert summary.where((F.col("fault_rate_pct") < 0) | (F.col("fault_rate_pct") > 100)).count() == 0


def test_confusion_counts_sum_to_rows(spark, odd):
    counts = risk_jobs.confusion_matrix(spark, odd).first()
    n = risk_jobs.prediction_kpis(spark, odd).first()["n"]
    assert counts["tn"] + counts["fp"] + counts["fn"] + counts["tp"] == n


def test_clamping_is_idempotent(spark, odd):
    once = features.clamp_sensors(tables.readings(spark, odd))
    twice = features.clamp_sensors(once)
    ok, why = same_rows(_rows(once), _rows(twice), tol=0.0)
    assert ok, why


def test_operators_accept_empty_input(spark, tiny):
    from fleetlens.operators import metrics, risk, workflow

    empty = fleet.filter_machines(tables.readings(spark, tiny), [])
    assert empty.count() == 0
    assert fleet.machine_summary(empty).count() == 0
    assert fleet.fleet_capacity(empty).first()["p95"] is None
    kpis = fleet.fleet_kpis(empty).first()
    assert kpis["total_readings"] == 0 and kpis["fault_pct"] is None
    assert features.rolling_zscores(empty).count() == 0
    assert features.build_feature_table(empty).count() == 0
    bn = fleet.detect_bottlenecks(fleet.machine_summary(empty))
    assert workflow.suggest_workflow(bn).count() == 0
    scored = empty.select("reading_id", F.lit(0.5).alias("p"), "fault_flag")
    assert metrics.roc_auc(scored).first()["auc"] is None
    assert risk.machine_risk(scored.withColumn("machine_name", F.lit("M"))).count() == 0
