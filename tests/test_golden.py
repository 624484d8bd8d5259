"""Golden cases: thresholds, rounding ties and small fleets with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import features, fleet, metrics, risk, workflow
from tests.builders import reading, readings_df

# Six machines, 20 readings each, constant output: (name, output, faults).
SMALL_FLEET = [("A", 100.0, 5), ("B", 102.0, 4), ("C", 104.0, 3), ("D", 40.0, 0), ("E", 106.0, 2), ("F", 110.0, 0)]


def small_fleet(spark, machines=SMALL_FLEET):
    rows, rid = [], 0
    for mid, (name, output, faults) in enumerate(machines):
        for i in range(20):
            rid += 1
            rows.append(reading(rid, name, mid, output=output, fault_flag=1 if i < faults else 0))
    return readings_df(spark, rows)


def by_name(df, key="machine_name"):
    return {r[key]: r for r in df.collect()}


def test_small_fleet_bottlenecks_and_oee(spark):
    readings = small_fleet(spark)
    summary = fleet.machine_summary(readings)
    p95 = fleet.fleet_capacity(readings).first()["p95"]
    assert p95 == 110.0
    bn = by_name(fleet.detect_bottlenecks(summary))
    oee = by_name(fleet.oee_report(summary, fleet.fleet_capacity(readings)))
    expected = {
        "A": (25.0, 0.2389, 0.9375, 63.92, True),
        "B": (20.0, 0.3143, 0.95, 70.47, True),
        "C": (15.0, 0.3897, 0.9625, 77.35, True),
        "D": (0.0, -2.0240, 1.0, 36.36, True),
        "E": (10.0, 0.4651, 0.975, 84.56, False),
        "F": (0.0, 0.6160, 1.0, 100.0, False),
    }
    for name, (rate, dev, avail, oee_pct, flagged) in expected.items():
        assert bn[name]["fault_rate_pct"] == rate
        assert bn[name]["output_deviation"] == pytest.approx(dev, abs=1e-4)
        assert bn[name]["is_bottleneck"] is flagged
        assert oee[name]["availability"] == pytest.approx(avail)
        assert oee[name]["oee_pct"] == oee_pct
        assert 0 <= oee[name]["oee_pct"] <= 100


def test_small_fleet_workflow(spark):
    bn = fleet.detect_bottlenecks(fleet.machine_summary(small_fleet(spark)))
    rows = sorted(workflow.suggest_workflow(bn).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["machine"], r["priority"]) for r in rows] == [
        (1, "A", "CRITICAL"),
        (2, "B", "HIGH"),
        (3, "C", "HIGH"),
        (4, "D", "HIGH"),
        (5, "F", "INFO"),
    ]
    assert rows[0]["reasons"] == ["fault rate 25.0%"]
    assert rows[3]["reasons"] == ["output 40 uph vs fleet avg 94"]
    assert rows[4]["reasons"] == ["Highest output (110 uph, fault rate 0.0%)"]
    assert rows[0]["actions"] == list(workflow.BOTTLENECK_ACTIONS)
    assert rows[4]["actions"] == [workflow.ROUTING_ACTION]


def test_no_info_row_with_one_healthy_machine(spark):
    machines = [m for m in SMALL_FLEET if m[0] != "E"]
    bn = fleet.detect_bottlenecks(fleet.machine_summary(small_fleet(spark, machines)))
    assert [r["priority"] for r in workflow.suggest_workflow(bn).collect()].count("INFO") == 0


def test_single_machine_has_no_deviation_and_no_suggestion(spark):
    bn = fleet.detect_bottlenecks(fleet.machine_summary(small_fleet(spark, [("F", 110.0, 0)]))).collect()
    assert bn[0]["output_deviation"] is None and bn[0]["is_bottleneck"] is False
    assert workflow.suggest_workflow(fleet.detect_bottlenecks(fleet.machine_summary(small_fleet(spark, [("F", 110.0, 0)])))).count() == 0


def test_rate_rounding_tie_goes_to_even_on_exact_value(spark):
    # 2999 faults in 20000 readings is exactly 14.995 %, which rounds to 15.0 and flags the machine.
    rows = [reading(i, "T", 1, fault_flag=1 if i <= 2999 else 0) for i in range(1, 20001)]
    rows += [reading(100000 + i, "U", 2, fault_flag=0) for i in range(1, 11)]
    summary = by_name(fleet.machine_summary(readings_df(spark, rows)))
    assert summary["T"]["fault_rate_pct"] == 15.0
    assert by_name(fleet.detect_bottlenecks(fleet.machine_summary(readings_df(spark, rows))))["T"]["is_bottleneck"]


def test_mean_rounding_tie_goes_to_even(spark):
    # 88.645 is a tie; half to even gives 88.64 (half up would give 88.65).
    rows = [reading(1, "M", output=88.64), reading(2, "M", output=88.65)]
    assert fleet.machine_summary(readings_df(spark, rows)).first()["avg_output"] == 88.64


def _zs(spark, values):
    rows = [reading(i + 1, "M", 7, temperature=v, vibration=v) for i, v in enumerate(values)]
    out = features.rolling_zscores(readings_df(spark, rows), block_rows=60)
    return [r["temp_zscore"] for r in sorted(out.collect(), key=lambda r: r["reading_id"])]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([10.0, 12.0, 11.0, 13.0, 24.0], [0, 0, 0, 0, 1.754116]),
        ([10.0, 12.0, None, 11.0, 13.0, 24.0], [0, 0, 0, 0, 0, 1.754116]),
        ([72.13] * 60, [0] * 60),
    ],
)
def test_rolling_zscore_cases(spark, values, expected):
    assert _zs(spark, values) == pytest.approx(expected, abs=1e-6)


def test_rolling_zscore_ramp_and_bound(spark):
    z = _zs(spark, [float(v) for v in range(1, 61)])
    assert z[4] == pytest.approx(1.264911, abs=1e-6)
    assert all(v == pytest.approx(1.680686, abs=1e-6) for v in z[49:])
    assert max(abs(v) for v in z) <= 49 / math.sqrt(50)


def test_rolling_zscore_blocks_match_plain_window(spark):
    values = [float((i * 37) % 101) for i in range(400)]
    plain = _zs(spark, values)
    rows = [reading(i + 1, "M", 7, temperature=v, vibration=v) for i, v in enumerate(values)]
    small_blocks = features.rolling_zscores(readings_df(spark, rows), block_rows=49)
    got = [r["temp_zscore"] for r in sorted(small_blocks.collect(), key=lambda r: r["reading_id"])]
    assert got == pytest.approx(plain, abs=1e-12)


def test_null_machine_keeps_zero_zscore(spark):
    rows = [reading(i + 1, None, None, temperature=float(i * i)) for i in range(10)]
    out = features.rolling_zscores(readings_df(spark, rows)).collect()
    assert {r["temp_zscore"] for r in out} == {0.0}


# Live verdict: (change from the base reading, model p, predicted, final p, type, level).
VERDICTS = [
    ({}, 0.4, 0, 0.4, "None", "LOW"),
    ({}, 0.45, 0, 0.45, "None", "MEDIUM"),
    ({}, 0.5, 1, 0.5, "Unknown Anomaly", "MEDIUM"),
    ({"temperature": 110.0}, 0.1, 0, 0.1, "None", "LOW"),
    ({"temperature": 130.0}, 0.1, 1, 0.65, "Overheating", "MEDIUM"),
    ({"temperature": 130.0, "vibration": 6.0}, 0.55, 1, 0.55, "Overheating", "MEDIUM"),
    ({"vibration": 6.0}, 0.7, 1, 0.7, "Bearing Wear", "MEDIUM"),
    ({"pressure": 1.9}, 0.71, 1, 0.71, "Pressure Drop", "HIGH"),
    ({"current": 26.0}, 0.49, 1, 0.65, "Electrical Surge", "MEDIUM"),
    ({"output": 39.0}, 0.1, 1, 0.65, "Unknown Anomaly", "MEDIUM"),
]


def test_live_verdicts(spark):
    rows = [reading(i + 1, **change) for i, (change, *_rest) in enumerate(VERDICTS)]
    p = spark.createDataFrame([(i + 1, v[1]) for i, v in enumerate(VERDICTS)], "reading_id long, p double")
    decided = risk.assess(risk.apply_safety_rules(p.join(readings_df(spark, rows), "reading_id")))
    got = {r["reading_id"]: r for r in decided.collect()}
    for i, (_, _, predicted, final, kind, level) in enumerate(VERDICTS):
        r = got[i + 1]
        assert (r["fault_predicted"], r["fault_type"], r["risk_level"]) == (predicted, kind, level)
        assert r["fault_probability"] == pytest.approx(final)
        if r["rule"] == 1:
            assert r["fault_predicted"] == 1


def test_risk_levels_and_decision_message(spark):
    df = spark.createDataFrame([(1, "Press_0000003", 0.73), (2, "Press_0000003", 0.51), (3, "Press_0000003", 0.12)],
                               "reading_id long, machine_name string, p double")
    got = {r["reading_id"]: r for r in risk.maintenance_decision(df).collect()}
    assert [got[i]["risk_level"] for i in (1, 2, 3)] == ["HIGH", "MEDIUM", "LOW"]
    assert got[2]["message"] == "[Press_0000003] MEDIUM RISK (51%) -- Monitor closely / Schedule inspection"
    assert got[1]["message"].startswith("[Press_0000003] HIGH RISK (73%)")


# Payload bodies and the status each must get; all made up for the test.
PAYLOADS = [
    ('{"temperature_c": 75, "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "ok"),
    ('{"temperature_c": 75, "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100, "note": "x"}', "ok"),
    ('{"temperature_c": "130", "vibration_mms": true, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "ok"),
    ("{}", "no_body"),
    ("null", "no_body"),
    ("{bad", "no_body"),
    ("", "no_body"),
    ("[]", "no_body"),
    (None, "no_body"),
    ('{"temperature_c": 75, "vibration_mms": 1.5, "cycle_time_s": 3.5, "output_rate_uph": 100}', "missing_fields"),
    ('{"temperature_c": null, "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "invalid_value"),
    ('{"temperature_c": "hot", "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "invalid_value"),
    ('{"temperature_c": "NaN", "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "invalid_value"),
    ('{"temperature_c": "inf", "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "invalid_value"),
    ('{"temperature_c": [1], "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "invalid_value"),
    ('{"Temperature_c": 75, "vibration_mms": 1.5, "pressure_bar": 5, "current_a": 13, "cycle_time_s": 3.5, "output_rate_uph": 100}', "missing_fields"),
]


def _scored(spark):
    faults = [0.9, 0.7, 0.5, 0.3]
    normals = [0.6, 0.5, 0.4, 0.2, 0.1, 0.1]
    rows = [(1, p) for p in faults] + [(0, p) for p in normals]
    return spark.createDataFrame(rows, "fault_flag int, p double")


def test_confusion_report_and_auc(spark):
    counts = metrics.confusion_matrix(_scored(spark))
    assert counts.first().asDict() == {"tn": 4, "fp": 2, "fn": 1, "tp": 3}
    report = {r["class"]: r for r in metrics.classification_report(counts).collect()}
    assert report["Fault"]["precision"] == pytest.approx(0.6)
    assert report["Fault"]["recall"] == pytest.approx(0.75)
    assert report["Fault"]["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert report["accuracy"]["f1"] == pytest.approx(0.7)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 10
    assert metrics.f1_score(counts).first()["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert metrics.roc_auc(_scored(spark)).first()["auc"] == pytest.approx(0.8125)


def test_auc_is_rank_based_and_null_for_one_class(spark):
    squeezed = _scored(spark).withColumn("p", F.col("p") * F.col("p") * 3 - 7)
    assert metrics.roc_auc(squeezed).first()["auc"] == pytest.approx(0.8125)
    only_faults = _scored(spark).where("fault_flag = 1")
    assert metrics.roc_auc(only_faults).first()["auc"] is None


def test_probability_histogram_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 0.025), (0, 0.9999)], "fault_flag int, p double")
    got = {(r["fault_flag"], r["bin"]): r["n"] for r in risk.probability_histogram(df).collect()}
    assert got == {(1, 40): 1, (1, 1): 1, (0, 2): 1, (0, 40): 1}


def test_rate_rounding_is_exact_for_large_counts(spark):
    from fleetlens.functions.numeric import round_ratio_half_even

    # 10**12 + 5 faults in 2 * 10**13 + 100 readings is exactly 5 %; the scaled count exceeds 2**53,
    # where floating-point division can no longer tell it from a value just below.
    df = spark.createDataFrame([(10**12 + 5, 2 * 10**13 + 100, 1, 8)], "f long, t long, f2 long, t2 long")
    got = df.select(
        round_ratio_half_even(F.col("f"), F.col("t"), 2, scale=100).alias("a"),
        round_ratio_half_even(F.col("f2"), F.col("t2"), 2, scale=100).alias("b"),
    ).first()
    assert got["a"] == 5.0
    assert got["b"] == 12.5
