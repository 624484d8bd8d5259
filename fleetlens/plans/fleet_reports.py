"""Fleet report jobs: each reads a folder of tables and returns one report DataFrame.

The readings are deduplicated by reading_id and cleaned of NaN once, then the
report operators run on them.  Nothing is collected: the caller decides
whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import downtime, fleet, workflow
from fleetlens.schema import SENSORS
from fleetlens.session import materialize, new_output_dir
from fleetlens.sources import tables

# Names used to show the machine filter: two real names and one in the wrong case.
EXAMPLE_MACHINE_NAMES = ["Conveyor_0000001", "Lathe_0000002", "press_0000003"]


def filter_machines(spark: SparkSession, tables_dir: str, names: list[str] | None = EXAMPLE_MACHINE_NAMES) -> DataFrame:
    """Readings of the chosen machines (exact names): reading_id, timestamp, machine_name."""
    readings = tables.readings(spark, tables_dir, ["timestamp", "machine_name"])
    return fleet.filter_machines(readings, names).select("reading_id", "timestamp", "machine_name")


SUMMARY_COLUMNS = ["machine_name", "fault_flag", "temperature_c", "vibration_mms", "output_rate_uph"]


def machine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: labelled readings, faults, fault rate and mean temperature, vibration and output (2 decimals, half to even)."""
    return fleet.machine_summary(tables.readings(spark, tables_dir, SUMMARY_COLUMNS))


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of fleet headline numbers: readings, faults, fault percentage and mean output."""
    return fleet.fleet_kpis(tables.readings(spark, tables_dir, ["fault_flag", "output_rate_uph"]))


def list_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct machine names in code-point order with their 1-based position."""
    return fleet.list_machines(tables.raw_readings(spark, tables_dir))


def output_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean output per machine at each exact reading time."""
    return fleet.output_timeseries(tables.readings(spark, tables_dir, ["timestamp", "machine_name", "output_rate_uph"]))


def sensor_distribution(spark: SparkSession, tables_dir: str, sensor: str = "temperature_c") -> DataFrame:
    """Box-plot statistics of one sensor per machine and fault flag."""
    return fleet.sensor_distribution(tables.readings(spark, tables_dir, ["machine_name", "fault_flag", sensor]), sensor)


def decode_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded faults with the name of their fault code (null for unknown codes)."""
    readings = tables.readings(spark, tables_dir, ["machine_name", "fault_code", "fault_flag"])
    return fleet.decode_faults(readings, tables.fault_codes(spark, tables_dir))


def fault_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults per named type with each type's share of them."""
    return fleet.fault_type_breakdown(decode_faults(spark, tables_dir))


def fault_types_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults per machine and named type."""
    return fleet.fault_types_by_machine(decode_faults(spark, tables_dir))


def fleet_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact linearly interpolated 95th percentile of output over all readings."""
    return fleet.fleet_capacity(tables.readings(spark, tables_dir, ["output_rate_uph"]))


def approx_fleet_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 95th percentile of output with a bounded rank error."""
    return fleet.approx_fleet_capacity(tables.readings(spark, tables_dir, ["output_rate_uph"]))


def approx_sensor_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature quartiles per machine with a bounded rank error and exact counts."""
    return fleet.approx_sensor_quartiles(tables.readings(spark, tables_dir, ["machine_name", "temperature_c"]))


def _summary_and_p95(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = tables.readings(spark, tables_dir, SUMMARY_COLUMNS)
    return fleet.machine_summary(readings), fleet.fleet_capacity(readings)


def oee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability, performance, quality and OEE per machine from its rounded summary and the fleet p95."""
    summary, p95 = _summary_and_p95(spark, tables_dir)
    return fleet.oee_report(summary, p95)


def format_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OEE report as display strings with percent signs."""
    return fleet.format_oee(oee_report(spark, tables_dir))


def fleet_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's mean output against the fleet, in fleet standard deviations."""
    return fleet.fleet_deviation(machine_summary(spark, tables_dir))


def _bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bottleneck table (one row per machine), computed once for its several consumers."""
    return materialize(fleet.detect_bottlenecks(machine_summary(spark, tables_dir)))


def detect_bottlenecks(spark: SparkSession, tables_dir: str, fault_threshold: float = 15.0) -> DataFrame:
    """The machine summary with output deviation and the bottleneck flag."""
    return fleet.detect_bottlenecks(machine_summary(spark, tables_dir), fault_threshold).drop("fleet_mean")


def bottleneck_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottleneck machines, worst fault rate first, with priority, reasons and standard actions."""
    return workflow.bottleneck_actions(_bottlenecks(spark, tables_dir))


def best_routing_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The healthy machine with the highest output, when at least two are healthy."""
    return workflow.best_routing_target(_bottlenecks(spark, tables_dir))


def suggest_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottleneck actions followed by the best routing target."""
    return workflow.suggest_workflow(_bottlenecks(spark, tables_dir))


def compact_machine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine summary of compact-layout readings."""
    return fleet.compact_machine_summary(tables.compact_readings(spark, tables_dir))


def machine_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault rate and mean output per machine type, joined to the fleet register."""
    readings = tables.readings(spark, tables_dir, ["machine_id", "fault_flag", "output_rate_uph"])
    return fleet.machine_type_summary(readings, tables.machines(spark, tables_dir))


def fleet_optimizer(readings: DataFrame, fault_threshold: float = 15.0) -> tuple[DataFrame, DataFrame]:
    """The optimizer's two outputs: per-machine bottleneck and OEE table, and workflow suggestions.

    The machine summary (one row per machine) is computed once and
    checkpointed; the bottleneck test, the OEE factors and the suggestions
    all read it.  The fleet p95 is likewise computed once, as a one-row table.
    """
    summary = materialize(fleet.machine_summary(readings))
    bottlenecks = fleet.detect_bottlenecks(summary, fault_threshold)
    oee = fleet.oee_report(summary, materialize(fleet.fleet_capacity(readings)))
    labelled = F.col("_records") > 0  # without labelled readings a machine can't be judged
    records = summary.select("machine_name", F.col("total_records").alias("_records"))
    report = bottlenecks.join(oee, "machine_name").join(records, "machine_name").select(
        "machine_name",
        "fault_rate_pct",
        "avg_output",
        "output_deviation",
        F.when(labelled, F.col("is_bottleneck")).otherwise(F.lit(False)).alias("is_bottleneck"),
        *(F.when(labelled, F.col(c)).alias(c) for c in ("availability", "performance", "quality", "oee_pct")),
    )
    return report, workflow.suggest_workflow(bottlenecks)


def fleet_optimizer_report(spark: SparkSession, tables_dir: str, suggestions_dir: str | None = None) -> DataFrame:
    """Run the fleet optimizer; the workflow suggestions are written as a side table.

    Returns the per-machine report.  The suggestions go to ``suggestions_dir``
    (a fresh folder under the work folder by default).
    """
    report, suggestions = fleet_optimizer(tables.readings(spark, tables_dir, SUMMARY_COLUMNS))
    target = suggestions_dir or new_output_dir(spark, "workflow_suggestions")
    suggestions.write.mode("overwrite").parquet(target)
    return report


def fleet_optimizer_suggestions(readings: DataFrame) -> DataFrame:
    """Just the workflow suggestions of the fleet optimizer."""
    return fleet_optimizer(readings)[1]


def compact_oee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE per machine from compact-layout readings (key machine_id, the machine's name).

    Same factors as ``oee_report``: the compact summary's rounded values and
    the exact 95th percentile of output_rate over all compact rows.
    """
    compact = tables.compact_readings(spark, tables_dir)
    summary = fleet.compact_machine_summary(compact)
    p95 = fleet.fleet_capacity(compact, output_col="output_rate")
    return fleet.oee_report(summary, p95, key="machine_id")


def find_failing_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and implausible values per machine and sensor, to find probes that need repair."""
    return fleet.failing_probes(tables.readings(spark, tables_dir, ["machine_name", *SENSORS]))


def maintenance_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The technicians' list: each bottleneck machine, where it stands, its usual fault and how to repair it."""
    return workflow.maintenance_work_list(
        bottleneck_actions(spark, tables_dir),
        fault_types_by_machine(spark, tables_dir),
        tables.machines(spark, tables_dir),
        tables.repair_advice(spark, tables_dir),
    )


def selected_machines_report(
    spark: SparkSession, tables_dir: str, names: list[str] | None = None, machine_type: str = "Lathe", suggestions_dir: str | None = None
) -> DataFrame:
    """Headline numbers, bottleneck test and OEE of chosen machines, compared only with each other.

    The machines are those in ``names`` or, without it, all of ``machine_type`` in the register.  Workflow
    suggestions for them are written to ``suggestions_dir`` (a fresh folder under the work folder by default).
    """
    readings = tables.readings(spark, tables_dir, SUMMARY_COLUMNS)
    if names is None:
        chosen = tables.machines(spark, tables_dir).where(F.col("machine_type") == machine_type)
        selected = readings.join(chosen, "machine_name", "left_semi")
    else:
        selected = fleet.filter_machines(readings, names)
    selected = materialize(selected)
    summary = materialize(fleet.machine_summary(selected))
    bottlenecks = fleet.detect_bottlenecks(summary)
    workflow.suggest_workflow(bottlenecks).write.mode("overwrite").parquet(suggestions_dir or new_output_dir(spark, "workflow_suggestions"))
    oee = fleet.oee_report(summary, materialize(fleet.fleet_capacity(selected))).select("machine_name", "oee_pct")
    kpis = materialize(fleet.fleet_kpis(selected))
    headline = {"selected_readings": "total_readings", "selected_faults": "fault_count", "selected_fault_pct": "fault_pct", "selected_mean_output": "mean_output"}
    return bottlenecks.join(oee, "machine_name").select(
        "machine_name", "total_records", "fault_rate_pct", "avg_output", "output_deviation", "is_bottleneck", "oee_pct",
        *(kpis.select(source).scalar().alias(out) for out, source in headline.items()),
    )


def machine_downtime_report(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """How often each machine breaks down, how long it stays down and how long it runs in between; the downtime log is written beside it."""
    readings = tables.readings(spark, tables_dir, ["timestamp", "machine_name", "fault_flag"])
    folder = log_dir or new_output_dir(spark, "downtime_log")
    downtime.breakdowns(readings).write.mode("overwrite").parquet(folder)
    return downtime.downtime_report(spark.read.parquet(folder), readings)
