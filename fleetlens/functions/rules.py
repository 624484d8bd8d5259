"""Safety rules, fault diagnosis and risk tiers as column expressions.

A null sensor satisfies no rule (a null comparison counts as false), so the
expressions stay null-safe without cleaning the input first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schema import NO_FAULT, UNKNOWN_ANOMALY, RiskTiers, SafetyRules


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def rule_conditions(
    rules: SafetyRules = SafetyRules(),
    temperature: str | Column = "temperature_c",
    vibration: str | Column = "vibration_mms",
    pressure: str | Column = "pressure_bar",
    current: str | Column = "current_a",
    output: str | Column = "output_rate_uph",
) -> list[tuple[Column, str | None]]:
    """The five strict threshold tests in diagnosis order, each with the fault it points to."""
    return [
        (F.coalesce(_c(temperature) > rules.max_temperature, F.lit(False)), "Overheating"),
        (F.coalesce(_c(vibration) > rules.max_vibration, F.lit(False)), "Bearing Wear"),
        (F.coalesce(_c(pressure) < rules.min_pressure, F.lit(False)), "Pressure Drop"),
        (F.coalesce(_c(current) > rules.max_current, F.lit(False)), "Electrical Surge"),
        (F.coalesce(_c(output) < rules.min_output, F.lit(False)), None),
    ]


def rule_fires(rules: SafetyRules = SafetyRules(), **columns: str | Column) -> Column:
    """True when any safety threshold is broken; never null."""
    conditions = [cond for cond, _ in rule_conditions(rules, **columns)]
    out = conditions[0]
    for cond in conditions[1:]:
        out = out | cond
    return out


def diagnose_expr(
    predicted: Column, rules: SafetyRules = SafetyRules(), **columns: str | Column
) -> Column:
    """Likely fault type of a predicted fault from the first threshold it breaks.

    Low output alone, or a fault only the model sees, is an Unknown Anomaly;
    a reading not predicted to be a fault gets the text None.
    """
    chain = None
    for cond, name in rule_conditions(rules, **columns):
        if name is None:
            continue
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    fault_type = chain.otherwise(F.lit(UNKNOWN_ANOMALY))
    return F.when(predicted == 1, fault_type).otherwise(F.lit(NO_FAULT))


def risk_tier(p: str | Column, tiers: RiskTiers = RiskTiers()) -> Column:
    """HIGH above tiers.high, MEDIUM above tiers.medium, LOW otherwise; null stays null."""
    p = _c(p)
    return (
        F.when(p > tiers.high, F.lit("HIGH"))
        .when(p > tiers.medium, F.lit("MEDIUM"))
        .when(p.isNotNull(), F.lit("LOW"))
    )


RISK_ACTIONS = {
    "HIGH": "Reduce load / Maintenance required",
    "MEDIUM": "Monitor closely / Schedule inspection",
    "LOW": "Normal operation. No action needed.",
}


def risk_action(level: Column) -> Column:
    """The standard action for a risk tier."""
    return (
        F.when(level == "HIGH", F.lit(RISK_ACTIONS["HIGH"]))
        .when(level == "MEDIUM", F.lit(RISK_ACTIONS["MEDIUM"]))
        .when(level == "LOW", F.lit(RISK_ACTIONS["LOW"]))
    )


def decision_message(name: Column, level: Column, p: Column) -> Column:
    """'[NAME] LEVEL RISK (P%) -- ACTION' with P the whole percent, rounded half to even."""
    percent = F.bround(p * 100, 0).cast("long").cast("string")
    return F.concat(
        F.lit("["), name, F.lit("] "), level, F.lit(" RISK ("), percent, F.lit("%) -- "), risk_action(level)
    )
