"""Workflow suggestions for the production floor, built on the bottleneck table.

The bottleneck table has one row per machine, so these operators work on a
fleet-sized table; the ordering into positions uses the distributed
position helper rather than a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import short_decimal_string
from fleetlens.operators.ordering import row_positions
from fleetlens.operators.risk import attach_advice

# The three standard actions for every bottleneck, in order.
BOTTLENECK_ACTIONS = (
    "Schedule immediate preventive maintenance",
    "Reduce feed rate by 15% until inspected",
    "Redirect load to standby unit if available",
)
# The action for the best routing target.
ROUTING_ACTION = "Route priority orders through this machine"

WORKFLOW_COLUMNS = ("position", "machine", "priority", "reasons", "actions")


def _whole(c):
    return F.bround(c, 0).cast("long").cast("string")


def bottleneck_actions(
    bottlenecks: DataFrame, fault_threshold: float = 15.0, critical_rate: float = 20.0, deviation_limit: float = -1.5
) -> DataFrame:
    """Bottleneck machines, worst fault rate first, with priority, reasons and the standard actions."""
    flagged = bottlenecks.where(F.col("is_bottleneck"))
    reasons = F.array_compact(
        F.array(
            F.when(
                F.col("fault_rate_pct") >= fault_threshold,
                F.concat(F.lit("fault rate "), short_decimal_string(F.col("fault_rate_pct")), F.lit("%")),
            ),
            F.when(
                F.col("output_deviation") < deviation_limit,
                F.concat(
                    F.lit("output "), _whole(F.col("avg_output")), F.lit(" uph vs fleet avg "), _whole(F.col("fleet_mean"))
                ),
            ),
        )
    )
    rows = flagged.select(
        F.col("machine_name").alias("machine"),
        F.col("fault_rate_pct"),
        F.when(F.col("fault_rate_pct") > critical_rate, F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("priority"),
        reasons.alias("reasons"),
        F.array(*[F.lit(a) for a in BOTTLENECK_ACTIONS]).alias("actions"),
    )
    ranked = row_positions(rows, [F.col("fault_rate_pct").desc_nulls_last(), F.col("machine").asc()], out="_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("position"), "machine", "priority", "reasons", "actions")


def best_routing_target(bottlenecks: DataFrame) -> DataFrame:
    """The healthy machine with the highest output, when at least two machines are healthy.

    One aggregate finds both the healthy count and the best machine (the
    smallest of (-output, name)), so no sort is needed.  Machines without an
    output cannot be picked, but still count as healthy.
    """
    healthy = bottlenecks.where(~F.col("is_bottleneck"))
    candidate = F.when(
        F.col("avg_output").isNotNull(),
        F.struct(
            (-F.col("avg_output")).alias("_neg_out"),
            F.col("machine_name"),
            F.col("avg_output"),
            F.col("fault_rate_pct"),
        ),
    )
    best = healthy.agg(F.count(F.lit(1)).alias("_healthy"), F.min(candidate).alias("_best"))
    chosen = best.where((F.col("_healthy") >= 2) & F.col("_best").isNotNull())
    reason = F.concat(
        F.lit("Highest output ("),
        _whole(F.col("_best.avg_output")),
        F.lit(" uph, fault rate "),
        short_decimal_string(F.col("_best.fault_rate_pct")),
        F.lit("%)"),
    )
    return chosen.select(
        F.col("_best.machine_name").alias("machine"),
        F.lit("INFO").alias("priority"),
        F.array(reason).alias("reasons"),
        F.array(F.lit(ROUTING_ACTION)).alias("actions"),
    )


def suggest_workflow(bottlenecks: DataFrame) -> DataFrame:
    """Bottleneck actions in order, then the best routing target one position after them."""
    actions = bottleneck_actions(bottlenecks)
    flagged = bottlenecks.agg(F.count_if(F.col("is_bottleneck"))).scalar()
    routing = best_routing_target(bottlenecks).select(
        (flagged + 1).cast("int").alias("position"), "machine", "priority", "reasons", "actions"
    )
    return actions.unionByName(routing)


def maintenance_work_list(actions: DataFrame, fault_types: DataFrame, machines: DataFrame, repair_advice: DataFrame) -> DataFrame:
    """Bottleneck machines with their place in the plant, most frequent fault and the repair steps for it.

    A machine without a named fault gets 'Unknown Anomaly'; one that is missing from the register has no place.
    """
    commonest = fault_types.groupBy(F.col("machine_name").alias("machine")).agg(
        F.min(F.struct(-F.col("n_faults"), "fault_type"))["fault_type"].alias("fault_type")
    )
    entry = F.struct(F.col("machine_id").isNull(), "machine_id", "site", "line_no")
    places = machines.groupBy(F.col("machine_name").alias("machine")).agg(F.min(entry).alias("_place"))
    work = actions.join(commonest, "machine", "left").join(places, "machine", "left")
    work = attach_advice(work.fillna("Unknown Anomaly", ["fault_type"]), repair_advice)
    return work.select(
        "position", "machine", "_place.site", "_place.line_no", "priority", "reasons", "fault_type", F.col("advice").alias("repair_steps")
    )
