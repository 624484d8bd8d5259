"""Decision and metric jobs over logged model scores and the readings they scored.

Scores are one model version's non-null probabilities, each reading once
(``tables.scores``), joined by reading_id to the deduplicated readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import nan_to_null
from fleetlens.functions.rules import rule_fires
from fleetlens.operators import metrics, risk, training
from fleetlens.schema import SENSORS
from fleetlens.sources import tables

DEFAULT_VERSION = "fm-2024.04"
VERSIONS = ("fm-2024.03", "fm-2024.04")


def scored_readings(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """One version's scores joined to their readings, with the rule baseline's flag."""
    readings = tables.readings(spark, tables_dir, ["machine_name", "fault_flag", *SENSORS])
    joined = risk.join_scores(tables.scores(spark, tables_dir, model_version), readings)
    return joined.withColumn("rule", rule_fires().cast("int"))


def apply_safety_rules(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Logged scores lifted by the safety rules, and the resulting fault prediction."""
    decided = risk.apply_safety_rules(scored_readings(spark, tables_dir, model_version))
    return decided.select(
        "reading_id", F.col("p").alias("model_probability"), "final_probability", "fault_predicted"
    )


def diagnose_fault(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """The likely fault type of each predicted fault."""
    decided = risk.apply_safety_rules(scored_readings(spark, tables_dir, model_version))
    return risk.diagnose_fault(decided).select("reading_id", "fault_predicted", "fault_type")


def attach_advice(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """The ordered repair steps for each reading's diagnosed fault type."""
    decided = risk.apply_safety_rules(scored_readings(spark, tables_dir, model_version))
    diagnosed = risk.diagnose_fault(decided).select("reading_id", "fault_type")
    return risk.attach_advice(diagnosed, tables.repair_advice(spark, tables_dir)).select(
        "reading_id", "fault_type", "advice"
    )


def assess_readings(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """The live verdict for each scored reading."""
    decided = risk.apply_safety_rules(scored_readings(spark, tables_dir, model_version))
    return risk.assess(decided).select("reading_id", "fault_predicted", "fault_probability", "fault_type", "risk_level")


def risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk tier of every logged probability."""
    log = tables.prediction_log(spark, tables_dir)
    return risk.risk_level(log).select("reading_id", "model_version", "risk_level")


def maintenance_decision(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Tier, action and message for every scored reading of a named machine."""
    return risk.maintenance_decision(scored_readings(spark, tables_dir, model_version))


def machine_risk(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Mean risk and high-risk count per machine."""
    return risk.machine_risk(scored_readings(spark, tables_dir, model_version))


def worst_risk_decisions(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Each machine's worst risk as a decision message."""
    return risk.worst_risk_decisions(scored_readings(spark, tables_dir, model_version))


def risk_bottlenecks(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Machines ranked by mean risk, flagged far above the fleet's mean."""
    return risk.risk_bottlenecks(scored_readings(spark, tables_dir, model_version))


def probability_histogram(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Counts of scores in 40 equal bins per true label."""
    return risk.probability_histogram(scored_readings(spark, tables_dir, model_version))


def _labelled(spark: SparkSession, tables_dir: str, model_version: str) -> DataFrame:
    return scored_readings(spark, tables_dir, model_version).where(F.col("fault_flag").isNotNull())


def confusion_matrix(spark: SparkSession, tables_dir: str, threshold: float = 0.5, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Counts of true and false positives and negatives of logged predictions."""
    return metrics.confusion_matrix(_labelled(spark, tables_dir, model_version), threshold=threshold)


def classification_report(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return metrics.classification_report(confusion_matrix(spark, tables_dir, 0.5, model_version))


def f1_score(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """The fault class's F1 of logged predictions."""
    return metrics.f1_score(confusion_matrix(spark, tables_dir, 0.5, model_version))


def roc_auc(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Exact ROC area of logged probabilities against recorded labels."""
    return metrics.roc_auc(_labelled(spark, tables_dir, model_version))


def prediction_kpis(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Model F1, rule F1, high-risk count and missed faults of logged predictions."""
    return metrics.prediction_kpis(scored_readings(spark, tables_dir, model_version))


def compare_with_rules(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Rule F1 on all labelled readings beside the logged model's F1 on the stratified hold-out."""
    readings = tables.readings(spark, tables_dir, ["fault_flag", *SENSORS]).withColumn("rule", rule_fires().cast("int"))
    eligible = training.eligible_rows(readings, SENSORS, "fault_flag").select("reading_id", "fault_flag")
    test_rows = training.stratified_split(eligible).where(F.col("is_test"))
    model_rows = test_rows.join(tables.scores(spark, tables_dir, model_version), "reading_id")
    return metrics.compare_with_rules(readings, model_rows)


def model_version_comparison(spark: SparkSession, tables_dir: str, versions=VERSIONS) -> DataFrame:
    """Both versions on the labelled readings that each of them scored."""
    log = tables.prediction_log(spark, tables_dir).where(
        F.col("model_version").isin(list(versions)) & F.col("fault_probability").isNotNull()
    )
    common = log.groupBy("reading_id").agg(F.countDistinct("model_version").alias("_v")).where(
        F.col("_v") == len(versions)
    )
    labels = tables.readings(spark, tables_dir, ["fault_flag"]).where(F.col("fault_flag").isNotNull())
    both = (
        log.join(common.select("reading_id"), "reading_id", "left_semi")
        .join(labels, "reading_id")
        .select("reading_id", "model_version", F.col("fault_probability").alias("p"), "fault_flag")
    )
    return metrics.version_comparison(both)


def choose_alarm_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each deployed model, the probability from which raising an alarm works best."""
    log = tables.prediction_log(spark, tables_dir).select("reading_id", "model_version", nan_to_null("fault_probability").alias("p"))
    labels = tables.readings(spark, tables_dir, ["fault_flag"])
    return metrics.best_thresholds(log.join(labels, "reading_id"))
