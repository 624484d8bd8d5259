"""Reports for chosen machines, and means over values that a sum can't hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import fleet, lookups
from fleetlens.plans import fleet_reports
from fleetlens.sources import tables


def test_a_selection_is_compared_only_with_itself(spark, tiny):
    lathes = [r[0] for r in tables.machines(spark, tiny).where("machine_type = 'Lathe'").select("machine_name").collect()]
    report = {r["machine_name"]: r for r in fleet_reports.selected_machines_report(spark, tiny).collect()}
    named = {r["machine_name"]: r for r in fleet_reports.selected_machines_report(spark, tiny, [*lathes, *lathes]).collect()}
    assert report == named and set(report) <= set(lathes) and report
    readings = tables.readings(spark, tiny).where(F.col("machine_name").isin(lathes)).toPandas()
    first = next(iter(report.values()))
    assert first["selected_readings"] == len(readings) and first["selected_faults"] == readings.fault_flag.sum()
    capacity = readings.output_rate_uph.quantile(0.95)
    means = {name: r["avg_output"] for name, r in report.items()}
    mean = sum(means.values()) / len(means)
    spread = (sum((m - mean) ** 2 for m in means.values()) / (len(means) - 1)) ** 0.5
    for name, r in report.items():
        assert abs(r["output_deviation"] - (means[name] - mean) / spread) < 1e-4
        quality = 1 - r["fault_rate_pct"] / 100
        availability = max(0.5, 1 - (1 - quality) / 4)  # ten minutes lost a fault, a record every forty
        assert abs(r["oee_pct"] - 100 * availability * min(means[name] / capacity, 1) * quality) < 0.02


def test_an_empty_selection_has_no_rows(spark, tiny):
    assert fleet_reports.selected_machines_report(spark, tiny, []).count() == 0


def test_means_add_and_count_the_same_finite_values_in_full_precision(spark):
    rows = [("a", 0, float("inf"), 1.0, 75.0), ("a", 0, 75.0, 1.0, 75.0), ("b", 0, 0.00499999999999, 1.0, 1e300), ("b", 0, 0.00500000000003, 1.0, 2.0)]
    readings = spark.createDataFrame(rows, "machine_name string, fault_flag int, temperature_c double, vibration_mms double, output_rate_uph double")
    found = {r["machine_name"]: r for r in fleet.machine_summary(readings).collect()}
    assert found["a"]["avg_temp"] == 75.0
    assert found["b"]["avg_temp"] == 0.01 and found["b"]["avg_output"] == 2.0  # just above the tie at 0.005


def test_a_lookup_of_long_texts_is_not_small(spark):
    texts = spark.range(3).select(F.repeat(F.lit("x"), 1000).alias("advice"))
    assert lookups.is_small(texts, 3) and not lookups.is_small(texts, 2) and not lookups.is_small(texts, 3, max_bytes=2000)
    assert lookups.is_small(texts.limit(0), 0)
