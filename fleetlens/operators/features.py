"""Feature engineering: ratio features, clipping, layout renames and rolling z-scores.

Row-wise features are plain projections (fused into the scan's codegen
stage).  Rolling z-scores need each machine's last 50 readings in time order;
a window keyed by machine alone would put a machine holding a third of the
rows into one task, so the sequence is cut into fixed-size blocks that carry
a 49-row halo from the block before (see ``rolling_zscores``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import ratio
from fleetlens.operators.ordering import in_blocks, row_positions
from fleetlens.schema import (
    COMPACT_REQUIRED,
    FULL_FEATURES,
    FULL_TO_COMPACT,
    SENSORS,
    SensorRanges,
)
from fleetlens.session import stored

# Readings in one window block; the halo adds at most 49 rows per block.
DEFAULT_BLOCK_ROWS = 50_000


def ratio_features(readings: DataFrame) -> DataFrame:
    """Add temp_vib_ratio, power_approx and efficiency_index (null on a null operand or zero divisor)."""
    return readings.withColumns(
        {
            "temp_vib_ratio": ratio("temperature_c", "vibration_mms"),
            "power_approx": F.col("current_a") * F.col("pressure_bar"),
            "efficiency_index": ratio("output_rate_uph", "cycle_time_s"),
        }
    )


def compact_features(compact: DataFrame) -> DataFrame:
    """Add the compact layout's temp_press_ratio and efficiency."""
    return compact.withColumns(
        {
            "temp_press_ratio": ratio("temperature", "pressure"),
            "efficiency": ratio("output_rate", "operating_time"),
        }
    )


def live_features(readings: DataFrame) -> DataFrame:
    """Features of a reading scored alone: the ratios, and both z-scores 0 (no history).

    Values the caller already supplies win over derived ones.
    """
    derived = {
        "temp_vib_ratio": ratio("temperature_c", "vibration_mms"),
        "power_approx": F.col("current_a") * F.col("pressure_bar"),
        "efficiency_index": ratio("output_rate_uph", "cycle_time_s"),
        "temp_zscore": F.lit(0.0),
        "vib_zscore": F.lit(0.0),
    }
    return readings.withColumns(
        {name: (F.coalesce(F.col(name), expr) if name in readings.columns else expr) for name, expr in derived.items()}
    )


def clamp_sensors(readings: DataFrame, ranges: SensorRanges = SensorRanges()) -> DataFrame:
    """Clip every sensor into its plausible range, ends included; null stays null."""
    clipped = {}
    for sensor in SENSORS:
        lo, hi = getattr(ranges, sensor)
        c = F.col(sensor)
        clipped[sensor] = F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))
    return readings.withColumns(clipped)


def require_columns(df: DataFrame, required, what: str = "the input") -> None:
    """Fail, naming the column, when a required column is missing."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise ValueError(f"{what} lacks {name}")


def normalize_layout(readings: DataFrame) -> DataFrame:
    """Rename full-layout columns to compact names (no unit conversion).

    Keeps reading_id, timestamp and the integer machine_id; fails, naming the
    column, when a source column is missing.
    """
    require_columns(readings, FULL_TO_COMPACT, "the full-layout readings")
    return readings.withColumnsRenamed(FULL_TO_COMPACT).select(
        "reading_id", "timestamp", "machine_id", "temperature", "pressure", "operating_time", "output_rate", "failure"
    )


def check_compact_layout(compact: DataFrame) -> DataFrame:
    """The compact readings, after checking the columns training needs."""
    require_columns(compact, COMPACT_REQUIRED, "the compact readings")
    return compact


def _zscore(x: str, prefix: str, min_values: int) -> F.Column:
    n, mean, std = F.col(f"_{prefix}_n"), F.col(f"_{prefix}_mean"), F.col(f"_{prefix}_std")
    z = F.coalesce(F.try_divide(F.col(x) - mean, std), F.lit(0.0))
    return F.when(F.col(x).isNull() | (n < min_values) | (std == 0), F.lit(0.0)).otherwise(z)


def rolling_zscores(
    readings: DataFrame,
    window_rows: int = 50,
    min_values: int = 5,
    order_cols: tuple[str, ...] = ("timestamp", "reading_id"),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add temp_zscore and vib_zscore against each machine's last ``window_rows`` readings.

    Within a machine_id, readings are ordered by ``order_cols``; a reading's
    frame is itself and up to window_rows - 1 readings before it.  z is
    (x - frame mean) / frame sample deviation over non-null values, and 0
    when the frame has fewer than ``min_values`` values, x is null, the
    deviation is 0 or machine_id is null.

    Plan: each machine's readings get exact positions from a range shuffle
    (a hot machine spreads over many tasks), positions are cut into blocks of
    ``block_rows``, and the last window_rows - 1 readings of every block are
    copied into the next block as a halo.  The window is then keyed by
    (machine, block), so no task holds more than block_rows + window_rows - 1
    readings and the result equals the plain per-machine window.
    """
    halo = window_rows - 1
    keyed = readings.where(F.col("machine_id").isNotNull())
    unkeyed = readings.where(F.col("machine_id").isNull()).withColumns(
        {"temp_zscore": F.lit(0.0), "vib_zscore": F.lit(0.0)}
    )
    placed = row_positions(keyed, list(order_cols), ["machine_id"], out="_idx")
    placed, along = in_blocks(placed, ["machine_id"], halo, block_rows, "_idx")
    frame = along.rowsBetween(-halo, 0)
    stats = {}
    for x, prefix in (("temperature_c", "t"), ("vibration_mms", "v")):
        stats[f"_{prefix}_n"] = F.count(x).over(frame)
        stats[f"_{prefix}_mean"] = F.avg(x).over(frame)
        stats[f"_{prefix}_std"] = F.stddev_samp(x).over(frame)
    scored = placed.withColumns(stats).where(F.col("_copy") == 0)
    scored = scored.withColumns(
        {"temp_zscore": _zscore("temperature_c", "t", min_values), "vib_zscore": _zscore("vibration_mms", "v", min_values)}
    )
    helper = [c for c in scored.columns if c.startswith("_")]
    return scored.drop(*helper).unionByName(unkeyed)


def order_compact_readings(compact: DataFrame) -> DataFrame:
    """Number compact readings from 0 in order of time, then every other column, nulls last.

    The global order comes from a range shuffle with per-slice offsets, so no
    single task sorts the whole table.
    """
    order = [F.col(c).asc_nulls_last() for c in compact.columns]
    placed = row_positions(compact, order, out="row_index")
    return placed.select("row_index", *compact.columns)


def add_row_index(readings: DataFrame, order_cols=("timestamp", "reading_id"), out: str = "row_index") -> DataFrame:
    """The 0-based position of each reading in time order (ties on reading_id)."""
    return row_positions(readings, list(order_cols), out=out)


def build_feature_table(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings (ingested_at dropped) with row_index, ratio features and rolling z-scores.

    Sorting for the index and for the scores moves only the columns that they need.
    """
    base = stored(readings.drop("ingested_at"), "feature_readings")
    indexed = add_row_index(base.select("reading_id", "timestamp")).drop("timestamp")
    scored = rolling_zscores(base.select("reading_id", "timestamp", "machine_id", "temperature_c", "vibration_mms"), block_rows=block_rows)
    derived = indexed.join(scored.select("reading_id", "temp_zscore", "vib_zscore"), "reading_id")
    return ratio_features(base.join(derived, "reading_id")).select(
        "reading_id",
        "timestamp",
        "machine_id",
        "machine_name",
        *SENSORS,
        "fault_code",
        "fault_flag",
        "row_index",
        "temp_vib_ratio",
        "power_approx",
        "efficiency_index",
        "temp_zscore",
        "vib_zscore",
    )


def complete_rows(df: DataFrame, features, label: str) -> DataFrame:
    """Rows whose features and label are all non-null (the rows a model can train on)."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def assemble_features(feature_table: DataFrame, features=FULL_FEATURES, label: str = "fault_flag") -> DataFrame:
    """Each complete reading as its ordered feature array and label."""
    complete = complete_rows(feature_table, features, label)
    return complete.select(
        "reading_id",
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )
