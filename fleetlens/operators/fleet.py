"""Fleet reports: per-machine summaries, KPIs, distributions, capacity, OEE and bottlenecks.

Every report is a grouped aggregate with map-side partial aggregation, so a
machine holding a third of the rows never lands whole in one task.  Fleet
level figures (means of machine means, the output percentile) are one-row
tables joined back to the small per-machine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import (
    decimal_sum,
    exact_mean_rounded,
    finite_count,
    fixed_decimal_string,
    round_ratio_half_even,
    rounded_half_even,
    short_decimal_string,
)
from fleetlens.operators.lookups import lookup_join
from fleetlens.operators.ordering import exact_quantiles, quantiles_from_counts, row_positions
from fleetlens.schema import SENSORS, SensorRanges
from fleetlens.session import materialize

# Sensors a box plot can be drawn for.
DISTRIBUTION_SENSORS = ("temperature_c", "vibration_mms", "pressure_bar", "current_a", "output_rate_uph")


def filter_machines(readings: DataFrame, names: list[str] | None = None, name_col: str = "machine_name") -> DataFrame:
    """Keep readings of the named machines; None keeps all, an empty list keeps none.

    Names compare exactly.  The filter is a plain IN predicate, so it reaches
    the Parquet scan as a pushed filter.
    """
    if names is None:
        return readings
    unique = list(dict.fromkeys(names))
    if not unique:
        return readings.where(F.lit(False))
    return readings.where(F.col(name_col).isin(unique))


def machine_summary_sums(
    readings: DataFrame,
    key: str = "machine_name",
    label: str = "fault_flag",
    means: dict[str, str] | None = None,
    by: tuple[str, ...] = (),
    more: tuple[Column, ...] = (),
) -> DataFrame:
    """Per-key exact partial sums behind ``machine_summary`` (mergeable, order independent).

    They are taken apart for each value of ``by``, together with ``more`` aggregates.
    """
    means = means if means is not None else {
        "avg_temp": "temperature_c",
        "avg_vibration": "vibration_mms",
        "avg_output": "output_rate_uph",
    }
    aggs = [
        F.count(label).alias("total_records"),
        F.sum(F.col(label).cast("long")).alias("fault_count"),
    ]
    for out, src in means.items():
        aggs.append(decimal_sum(src).alias(f"{out}__sum"))
        aggs.append(finite_count(src).alias(f"{out}__n"))
    return readings.where(F.col(key).isNotNull()).groupBy(key, *by).agg(*aggs, *more)


def merge_machine_sums(sums: DataFrame, key: str = "machine_name") -> DataFrame:
    """Partial sums that were taken apart, added up for each machine."""
    added = [c for c in sums.columns if c.endswith(("__sum", "__n")) or c in ("n_readings", "total_records", "fault_count")]
    return sums.groupBy(key).agg(*(F.sum(c).alias(c) for c in added))


def finish_machine_summary(
    sums: DataFrame, key: str = "machine_name", means: tuple[str, ...] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Round the partial sums: rate and means half to even to 2 decimals on the exact value."""
    means = means if means is not None else tuple(
        c[: -len("__sum")] for c in sums.columns if c.endswith("__sum")
    )
    cols = [
        F.col(key),
        *by,
        F.col("total_records"),
        F.col("fault_count"),
        round_ratio_half_even(F.col("fault_count"), F.col("total_records"), 2, scale=100).alias("fault_rate_pct"),
    ]
    for out in means:
        cols.append(exact_mean_rounded(F.col(f"{out}__sum"), F.col(f"{out}__n"), 2).alias(out))
    return sums.select(*cols)


def machine_summary(readings: DataFrame, key: str = "machine_name", label: str = "fault_flag") -> DataFrame:
    """Per machine: readings with a label, faults, fault rate and mean temperature, vibration and output.

    Machines with a null name are left out.  The four figures are rounded
    half to even to 2 decimals on the exact value, and later reports compute
    on these rounded values.
    """
    return finish_machine_summary(machine_summary_sums(readings, key, label), key)


def compact_machine_summary(compact: DataFrame) -> DataFrame:
    """``machine_summary`` for the compact layout (no vibration column)."""
    sums = machine_summary_sums(
        compact, key="machine_id", label="failure", means={"avg_temp": "temperature", "avg_output": "output_rate"}
    )
    return finish_machine_summary(sums, key="machine_id", means=("avg_temp", "avg_output"))


def fleet_kpi_sums(readings: DataFrame) -> DataFrame:
    """One row of exact, mergeable partial sums behind ``fleet_kpis``."""
    return readings.agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.sum(F.col("fault_flag").cast("long")).alias("fault_count"),
        F.count("fault_flag").alias("_labelled"),
        decimal_sum("output_rate_uph").alias("_out_sum"),
        finite_count("output_rate_uph").alias("_out_n"),
    )


def finish_fleet_kpis(agg: DataFrame) -> DataFrame:
    """Round the KPI sums: fault percentage to 1 decimal, mean output to a whole number."""
    return agg.select(
        "total_readings",
        "fault_count",
        round_ratio_half_even(F.col("fault_count"), F.col("_labelled"), 1, scale=100).alias("fault_pct"),
        exact_mean_rounded(F.col("_out_sum"), F.col("_out_n"), 0).alias("mean_output"),
    )


def fleet_kpis(readings: DataFrame) -> DataFrame:
    """One row: readings, faults, fault percentage (1 decimal) and mean output (whole number)."""
    return finish_fleet_kpis(fleet_kpi_sums(readings))


def list_machines(readings: DataFrame, name_col: str = "machine_name") -> DataFrame:
    """Distinct non-null machine names with their 1-based position in code-point order."""
    names = readings.where(F.col(name_col).isNotNull()).select(name_col).distinct()
    return row_positions(names, [name_col], out="_pos").select(
        name_col, (F.col("_pos") + 1).cast("int").alias("position")
    )


def output_timeseries(readings: DataFrame) -> DataFrame:
    """Mean output per machine at each exact reading time, unrounded and unbucketed."""
    return (
        readings.where(F.col("machine_name").isNotNull())
        .groupBy("timestamp", "machine_name")
        .agg(F.avg("output_rate_uph").alias("avg_output"))
    )


def sensor_distribution(readings: DataFrame, sensor: str = "temperature_c") -> DataFrame:
    """Box-plot statistics of one sensor per machine and fault flag.

    Linear quartiles, whiskers at the furthest values within 1.5 IQR of the
    quartiles, and a count of the values beyond the whiskers.
    """
    if sensor not in DISTRIBUTION_SENSORS:
        raise ValueError(f"sensor must be one of {DISTRIBUTION_SENSORS}, got {sensor!r}")
    keys = ["machine_name", "fault_flag"]
    # Rows collapse to distinct values with counts (partial aggregation, so a
    # machine with a third of the rows is pre-aggregated on every task); the
    # quartiles and the whisker pass both work on that table, computed once.
    values = readings.where(
        F.col("machine_name").isNotNull() & F.col("fault_flag").isNotNull() & F.col(sensor).isNotNull()
    )
    distinct = materialize(values.groupBy(*keys, F.col(sensor).alias("_x")).agg(F.count(F.lit(1)).alias("_c")))
    quart = quantiles_from_counts(distinct, "_x", "_c", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys, count_col="n")
    fences = quart.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lo": F.col("q1") - 1.5 * F.col("_iqr"), "_hi": F.col("q3") + 1.5 * F.col("_iqr")}
    )
    whiskers = (
        distinct.join(fences.select(*keys, "_lo", "_hi"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("lower_whisker"),
            F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("upper_whisker"),
            F.sum(F.when((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi")), F.col("_c")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )
    return quart.join(whiskers, keys).select(
        "machine_name",
        F.col("fault_flag").cast("int"),
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def decode_faults(readings: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Recorded faults (fault_flag 1) with the name of their code; unknown codes give null.

    fault_codes is a small lookup: broadcast once its size is checked, so
    the faults are never shuffled on their few, heavily repeated codes.
    """
    faults = readings.where(F.col("fault_flag") == 1)
    codes = fault_codes.select("fault_code", "fault_type")
    return lookup_join(faults, codes, "fault_code").select("reading_id", "machine_name", "fault_code", "fault_type")


def fault_type_breakdown(decoded: DataFrame) -> DataFrame:
    """Faults per named type and each type's share of all named faults (unrounded percent)."""
    counts = decoded.where(F.col("fault_type").isNotNull()).groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("n_faults")
    )
    total = counts.agg(F.sum("n_faults")).scalar()
    return counts.select("fault_type", "n_faults", (F.col("n_faults") * 100.0 / total).alias("share_pct"))


def fault_types_by_machine(decoded: DataFrame) -> DataFrame:
    """Faults per (machine, named type) pair that occurs."""
    return (
        decoded.where(F.col("machine_name").isNotNull() & F.col("fault_type").isNotNull())
        .groupBy("machine_name", "fault_type")
        .agg(F.count(F.lit(1)).alias("n_faults"))
    )


def fleet_capacity(readings: DataFrame, output_col: str = "output_rate_uph", q: float = 0.95) -> DataFrame:
    """One row: the exact linearly interpolated 95th percentile of output (null without values)."""
    quant = exact_quantiles(readings.select(output_col), output_col, {"p95": q}, count_col=None)
    return readings.sparkSession.range(1).select(quant.select(F.col("p95").cast("double")).scalar().alias("p95"))


def approx_fleet_capacity(readings: DataFrame, output_col: str = "output_rate_uph", accuracy: int = 10000) -> DataFrame:
    """One row: an approximate 95th percentile with rank error at most n / accuracy.

    A fixed-size quantile sketch per task, merged once: constant memory for
    any number or variety of values.
    """
    return readings.agg(F.percentile_approx(output_col, 0.95, accuracy).alias("p95"))


def approx_sensor_quartiles(readings: DataFrame, sensor: str = "temperature_c", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of one sensor per machine from mergeable sketches, with exact counts."""
    values = readings.where(F.col("machine_name").isNotNull() & F.col(sensor).isNotNull())
    agg = values.groupBy("machine_name").agg(
        F.count(sensor).alias("n"), F.percentile_approx(sensor, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return agg.select(
        "machine_name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def fleet_deviation(summary: DataFrame) -> DataFrame:
    """Each machine's rounded mean output against the fleet, in fleet standard deviations.

    The fleet mean and sample deviation are over machines (each once), not
    rows; with one machine the deviation is null.
    """
    fleet = summary.agg(
        F.struct(F.avg("avg_output").alias("mean"), F.stddev_samp("avg_output").alias("std"))
    ).scalar()
    return summary.select(
        "machine_name",
        "avg_output",
        fleet["mean"].alias("fleet_mean"),
        fleet["std"].alias("fleet_std"),
    ).withColumn("output_deviation", (F.col("avg_output") - F.col("fleet_mean")) / (F.col("fleet_std") + 1e-6))


def detect_bottlenecks(summary: DataFrame, fault_threshold: float = 15.0, deviation_limit: float = -1.5) -> DataFrame:
    """machine_summary plus output_deviation and is_bottleneck.

    A machine is a bottleneck when its rounded fault rate reaches the
    threshold or its output lies more than 1.5 fleet deviations below the
    fleet mean; a null term counts as false.
    """
    dev = fleet_deviation(summary).select("machine_name", "fleet_mean", "output_deviation")
    out = summary.join(dev, "machine_name")
    flag = F.coalesce(F.col("fault_rate_pct") >= fault_threshold, F.lit(False)) | F.coalesce(
        F.col("output_deviation") < deviation_limit, F.lit(False)
    )
    return out.withColumn("is_bottleneck", flag)


def oee_report(
    summary: DataFrame, p95: DataFrame, shift_minutes: float = 480.0, downtime_minutes: float = 10.0, key: str = "machine_name"
) -> DataFrame:
    """Overall equipment effectiveness per machine from its rounded summary.

    availability = 1 - 10 * faults / (records * 480 / 12), clipped to [0.5, 1];
    performance = avg_output / fleet p95, clipped to [0, 1];
    quality = 1 - fault_rate_pct / 100; oee_pct = 100 * their product,
    rounded half to even to 2 decimals (the factors stay unrounded).
    """
    slots = shift_minutes / 12.0
    availability = F.least(
        F.greatest(
            1 - F.try_divide(F.col("fault_count") * downtime_minutes, F.col("total_records") * slots), F.lit(0.5)
        ),
        F.lit(1.0),
    )
    performance = F.least(F.greatest(F.try_divide(F.col("avg_output"), F.col("p95")), F.lit(0.0)), F.lit(1.0))
    quality = 1 - F.col("fault_rate_pct") / 100
    with_p95 = summary.withColumn("p95", p95.select("p95").scalar())
    # least/greatest skip nulls, so a null input is carried through explicitly.
    availability = F.when(F.col("fault_count").isNotNull() & (F.col("total_records") > 0), availability)
    performance = F.when(F.col("avg_output").isNotNull() & F.col("p95").isNotNull(), performance)
    scored = with_p95.select(
        key, availability.alias("availability"), performance.alias("performance"), quality.alias("quality")
    )
    return scored.withColumn(
        "oee_pct", rounded_half_even(F.col("availability") * F.col("performance") * F.col("quality") * 100, 2)
    )


def format_oee(oee: DataFrame) -> DataFrame:
    """OEE factors as percentage strings with one decimal, oee_pct in shortest form, each with %."""

    def pct(c: str):
        return F.concat(fixed_decimal_string(F.col(c) * 100, 1), F.lit("%"))

    return oee.select(
        "machine_name",
        pct("availability").alias("availability"),
        pct("performance").alias("performance"),
        pct("quality").alias("quality"),
        F.concat(short_decimal_string(F.col("oee_pct")), F.lit("%")).alias("oee_pct"),
    )


def machine_type_summary(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Fault rate and mean output per machine type, joining readings to the fleet register.

    Readings are first reduced to one row of partial sums per machine (map-side
    partial aggregation, so a machine holding a third of the rows never
    reaches a join whole); only that per-machine table meets the register.
    """
    register = machines.select("machine_id", "machine_type").dropDuplicates(["machine_id"])
    sums = readings.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count("fault_flag").alias("_labelled"),
        F.sum(F.col("fault_flag").cast("long")).alias("_faults"),
        decimal_sum("output_rate_uph").alias("_out_sum"),
        finite_count("output_rate_uph").alias("_out_n"),
    )
    per_machine = sums.join(register, "machine_id")
    agg = per_machine.groupBy("machine_type").agg(
        F.count(F.lit(1)).alias("n_machines"),
        F.sum("_labelled").alias("total_records"),
        F.sum("_faults").alias("fault_count"),
        F.sum("_out_sum").alias("_out_sum"),
        F.sum("_out_n").alias("_out_n"),
    )
    return agg.select(
        "machine_type",
        "n_machines",
        "total_records",
        "fault_count",
        round_ratio_half_even(F.col("fault_count"), F.col("total_records"), 2, scale=100).alias("fault_rate_pct"),
        exact_mean_rounded(F.col("_out_sum"), F.col("_out_n"), 2).alias("avg_output"),
    )


def failing_probes(readings: DataFrame, ranges: SensorRanges = SensorRanges()) -> DataFrame:
    """Per machine and sensor: readings, missing values, values outside the plausible range and the share of both."""
    counts = [F.count(F.lit(1)).alias("n_readings")]
    for sensor in SENSORS:
        counts.append(F.count_if(F.col(sensor).isNull()).alias(f"{sensor}__missing"))
        counts.append(F.count_if(~F.col(sensor).between(*getattr(ranges, sensor))).alias(f"{sensor}__outside"))
    machines = readings.where(F.col("machine_name").isNotNull()).groupBy("machine_name").agg(*counts)
    probes = [
        F.struct(F.lit(s).alias("sensor"), F.col(f"{s}__missing").alias("n_missing"), F.col(f"{s}__outside").alias("n_implausible"))
        for s in SENSORS
    ]
    rows = machines.select("machine_name", "n_readings", F.explode(F.array(*probes)).alias("p"))
    bad = 100 * (F.col("p.n_missing") + F.col("p.n_implausible")) / F.col("n_readings")
    return rows.select("machine_name", "p.sensor", "n_readings", "p.n_missing", "p.n_implausible", bad.alias("bad_pct"))
