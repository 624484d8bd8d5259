"""Breakdowns of machines: unbroken runs of fault readings, and the time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordering import in_blocks, row_positions


def local_seconds(time: str) -> Column:
    """Exact seconds of a timestamp without zone, so that no change of clocks comes in."""
    days = F.unix_date(F.to_date(time)).cast("long") * 86400
    return (days + F.hour(time) * 3600 + F.minute(time) * 60).cast("decimal(20,0)") + F.expr(f"extract(SECOND FROM `{time}`)")


def breakdowns(readings: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """The downtime log: ``machine_name``, ``started`` and ``ended`` of every breakdown.

    A breakdown starts with the first of its fault readings, in order of time and reading_id, and ends with the next reading
    that isn't one; ``ended`` is null while there is none.  Readings without a machine name or fault flag are left out.
    Only readings where the state changes are paired, so a busy machine is the work of many tasks.
    """
    known = readings.where("machine_name is not null and fault_flag is not null")
    known = known.select("reading_id", "timestamp", "machine_name", (F.col("fault_flag") == 1).alias("down"))
    placed = row_positions(known, ["timestamp", "reading_id"], ["machine_name"], out="at")
    blocks, along = in_blocks(placed, ["machine_name"], 1, block_rows, "at")
    was = F.coalesce(F.lag("down").over(along), F.lit(False))
    changes = blocks.withColumn("was", was).where((F.col("_copy") == 0) & (F.col("down") != F.col("was"))).select("machine_name", "timestamp", "at", "down")
    # A machine's changes are in turn a start and an end.
    pairs = row_positions(changes, ["at"], ["machine_name"], out="turn").withColumn("pair", F.floor(F.col("turn") / 2))
    return pairs.groupBy("machine_name", "pair").agg(
        F.max(F.when(F.col("down"), F.col("timestamp"))).alias("started"), F.max(F.when(~F.col("down"), F.col("timestamp"))).alias("ended")
    ).drop("pair")


def downtime_report(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Per machine: breakdowns, mean hours down and up between them, and whether it is down now.

    Sums of all starts and ends give the means: the time between breakdowns runs from each end but the last to each start but the first.
    """
    start, end = local_seconds("started"), local_seconds("ended")
    is_down = F.count_if(F.col("ended").isNull()) > 0
    sums = log.groupBy("machine_name").agg(
        F.count("*").alias("n_breakdowns"), F.count("ended").alias("_ended"), is_down.alias("is_down"),
        F.sum(F.when(F.col("ended").isNotNull(), end - start)).alias("_down"),
        (F.sum(start) - F.min(start) - F.coalesce(F.sum(end), F.lit(0)) + F.when(is_down, 0).otherwise(F.max(end))).alias("_up"),
    )
    machines = readings.where("machine_name is not null and fault_flag is not null").select("machine_name").distinct()
    hours = lambda total, n: F.try_divide(F.col(total).cast("double"), n * 3600.0)
    return machines.join(sums, "machine_name", "left").select(
        "machine_name", F.coalesce("n_breakdowns", F.lit(0)).alias("n_breakdowns"), hours("_down", F.col("_ended")).alias("mean_down_hours"),
        hours("_up", F.col("n_breakdowns") - 1).alias("mean_up_hours"), F.coalesce("is_down", F.lit(False)).alias("is_down"),
    )
