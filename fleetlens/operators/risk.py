"""From fault probabilities to decisions: safety override, diagnosis, advice, tiers and risk reports.

Scores and readings are both large and keyed by reading_id, so they meet in
a shuffle join on that high-cardinality key.  The fixed repair-advice lookup
(a handful of rows per fault type) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rules import decision_message, diagnose_expr, risk_action, risk_tier, rule_fires
from fleetlens.operators.lookups import lookup_join
from fleetlens.operators.ordering import row_positions
from fleetlens.schema import RiskTiers, SafetyRules

# Probability a firing safety rule lifts a low model score to.
OVERRIDE_PROBABILITY = 0.65


def join_scores(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Scores (reading_id, p) with their readings' columns; unmatched scores drop out."""
    return scores.join(readings, "reading_id")


def apply_safety_rules(
    scored: DataFrame,
    p_col: str = "p",
    rules: SafetyRules = SafetyRules(),
    override: float = OVERRIDE_PROBABILITY,
    threshold: float = 0.5,
) -> DataFrame:
    """Add rule, final_probability and fault_predicted.

    A firing rule lifts p below the threshold to ``override``; p at or above
    it is kept (so 0.49 becomes 0.65 while 0.55 stays 0.55).  A fault is
    predicted when the final probability reaches the threshold.
    """
    fires = rule_fires(rules)
    final = F.when(fires & (F.col(p_col) < threshold), F.lit(override)).otherwise(F.col(p_col))
    return scored.withColumns(
        {
            "rule": fires.cast("int"),
            "final_probability": final,
        }
    ).withColumn("fault_predicted", (F.col("final_probability") >= threshold).cast("int"))


def diagnose_fault(decided: DataFrame, rules: SafetyRules = SafetyRules()) -> DataFrame:
    """Add fault_type: the first threshold a predicted fault breaks, else Unknown Anomaly; None when no fault."""
    return decided.withColumn("fault_type", diagnose_expr(F.col("fault_predicted"), rules))


def advice_lists(repair_advice: DataFrame) -> DataFrame:
    """One row per fault type with its advice texts ordered by step."""
    steps = repair_advice.groupBy("fault_type").agg(
        F.array_sort(F.collect_list(F.struct("step", "advice"))).alias("_steps")
    )
    return steps.select("fault_type", F.transform("_steps", lambda s: s["advice"]).alias("advice"))


def attach_advice(diagnosed: DataFrame, repair_advice: DataFrame) -> DataFrame:
    """Add advice: the ordered repair steps of the diagnosed type; an empty list otherwise."""
    # The lists hold every advice row once, so the advice table's rows bound their size.
    joined = lookup_join(diagnosed, advice_lists(repair_advice), "fault_type", source=repair_advice)
    return joined.withColumn("advice", F.coalesce(F.col("advice"), F.array().cast("array<string>")))


def assess(decided: DataFrame, tiers: RiskTiers = RiskTiers(), rules: SafetyRules = SafetyRules()) -> DataFrame:
    """The live verdict: fault_predicted, fault_probability (4 decimals), fault_type and risk_level.

    Tier and type use the unrounded final probability.
    """
    diagnosed = diagnose_fault(decided, rules)
    return diagnosed.withColumns(
        {
            "fault_probability": F.bround(F.col("final_probability"), 4),
            "risk_level": risk_tier(F.col("final_probability"), tiers),
        }
    )


def risk_level(log: DataFrame, p_col: str = "fault_probability", tiers: RiskTiers = RiskTiers()) -> DataFrame:
    """Add risk_level (HIGH, MEDIUM, LOW; null for a null probability)."""
    return log.withColumn("risk_level", risk_tier(F.col(p_col), tiers))


def maintenance_decision(scored: DataFrame, p_col: str = "p", tiers: RiskTiers = RiskTiers()) -> DataFrame:
    """Every scored reading of a named machine with its tier, action and message."""
    named = scored.where(F.col("machine_name").isNotNull())
    level = risk_tier(F.col(p_col), tiers)
    return named.select(
        "reading_id",
        "machine_name",
        level.alias("risk_level"),
        risk_action(level).alias("action"),
        decision_message(F.col("machine_name"), level, F.col(p_col)).alias("message"),
    )


def machine_risk(scored: DataFrame, p_col: str = "p", tiers: RiskTiers = RiskTiers()) -> DataFrame:
    """Per named machine: scored readings, mean risk (unrounded) and readings above the HIGH tier."""
    return (
        scored.where(F.col("machine_name").isNotNull())
        .groupBy("machine_name")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.avg(p_col).alias("avg_risk"),
            F.count_if(F.col(p_col) > tiers.high).alias("high_risk_n"),
        )
    )


def worst_risk_decisions(scored: DataFrame, p_col: str = "p", tiers: RiskTiers = RiskTiers()) -> DataFrame:
    """Each named machine's highest risk as a tier and a decision message."""
    worst = scored.where(F.col("machine_name").isNotNull()).groupBy("machine_name").agg(F.max(p_col).alias("worst_risk"))
    level = risk_tier(F.col("worst_risk"), tiers)
    return worst.select(
        "machine_name",
        "worst_risk",
        level.alias("risk_level"),
        decision_message(F.col("machine_name"), level, F.col("worst_risk")).alias("decision"),
    )


def risk_bottlenecks(scored: DataFrame, p_col: str = "p", factor: float = 1.5) -> DataFrame:
    """Machines by mean risk, highest first; flagged when above ``factor`` times the mean of machine means."""
    per_machine = scored.where(F.col("machine_name").isNotNull()).groupBy("machine_name").agg(
        F.avg(p_col).alias("avg_risk")
    )
    fleet_avg = per_machine.agg(F.avg("avg_risk")).scalar()
    flagged = per_machine.withColumn("fleet_avg_risk", fleet_avg).withColumn(
        "needs_capacity", F.coalesce(F.col("avg_risk") > factor * F.col("fleet_avg_risk"), F.lit(False))
    )
    ranked = row_positions(flagged, [F.col("avg_risk").desc_nulls_last(), F.col("machine_name").asc()], out="_pos")
    return ranked.select(
        "machine_name", (F.col("_pos") + 1).cast("int").alias("position"), "avg_risk", "fleet_avg_risk", "needs_capacity"
    )


def probability_histogram(scored: DataFrame, p_col: str = "p", label: str = "fault_flag", bins: int = 40) -> DataFrame:
    """Counts of readings per true label and equal-width probability bin (p = 1 goes in the last bin)."""
    labelled = scored.where(F.col(label).isNotNull() & F.col(p_col).isNotNull())
    b = F.least(F.floor(F.col(p_col) * bins).cast("int") + 1, F.lit(bins))
    return labelled.groupBy(F.col(label).cast("int").alias(label), b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
