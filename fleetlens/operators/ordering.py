"""Exact ranks, quantiles and ROC area without funnelling a group into one task.

A window with no partition key, or keyed by a handful of values such as a
label or a machine that holds a third of the rows, runs in a single task.
These helpers get the same exact answers from a range-partitioned sort:

1. ``repartitionByRange`` spreads the ordered key space over many tasks,
   hot groups included, and each task sorts its slice; the sliced data is
   checkpointed so that counts and rows see the same slicing;
2. each task counts its slice per group (a table of at most
   partitions x groups rows);
3. a prefix sum over that small table gives every slice its offset;
4. a row's position is its slice offset plus its place inside the slice.

Quantiles and ROC area first collapse rows to distinct values with counts
(a partial aggregate), so work scales with distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.lookups import lookup_side


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_cols(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys where null matches null, keeping one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _materialize(ranged: DataFrame) -> DataFrame:
    """Write the sliced data once to the checkpoint folder and read it back.

    Range bounds are sampled from the input, whose row order after a shuffle
    is not fixed; evaluating the slicing twice (once for the slice counts,
    once for the rows) could cut the key space differently.  A reliable
    checkpoint fixes one slicing for both uses and survives lost executors.
    """
    from fleetlens.session import materialize

    return materialize(ranged)


def row_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    partition_cols: Sequence[str] = (),
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order_cols`` order within its partition group.

    Rows equal in every order column get consecutive positions in an
    unspecified order.  One range shuffle; the per-slice counts reuse it.
    """
    n = num_partitions or _shuffle_partitions(df)
    keys = [*(F.col(c).asc_nulls_first() for c in partition_cols), *_sort_cols(order_cols)]
    ranged = _materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    slices = ranged.groupBy("_slice", *partition_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*partition_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    slices = slices.select("_slice", *partition_cols, "_offset", "_first")
    # A row for each partition, and one more for each group: mostly few, so that the rows themselves need not move again.
    slices = lookup_side(_materialize(slices)) if partition_cols else F.broadcast(slices)
    joined = _null_safe_join(ranged, slices, ["_slice", *partition_cols])
    return joined.withColumn(out, F.col("_offset") + F.col("_seq") - F.col("_first")).drop(
        "_slice", "_seq", "_offset", "_first"
    )


def in_blocks(placed: DataFrame, partition_cols: Sequence[str], before: int, block_rows: int, position: str) -> tuple[DataFrame, Window]:
    """Cut long sequences into blocks that each carry the last ``before`` rows of the block ahead.

    ``position`` numbers the rows of a sequence from 0.  A window of the result looks at up to
    ``before`` rows ahead of each row without holding a whole sequence in one task.
    Rows that a block only carries have ``_copy`` 1; drop them after the window.
    """
    if block_rows < before:
        raise ValueError(f"a block of {block_rows} rows can't carry {before}")
    at = F.col(position)
    copies = F.when(at % block_rows >= block_rows - before, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    blocks = placed.withColumn("_copy", F.explode(copies)).withColumn("_block", F.floor(at / block_rows).cast("long") + F.col("_copy"))
    return blocks, Window.partitionBy(*partition_cols, "_block").orderBy(position)


def weight_before(
    df: DataFrame,
    order_cols: Sequence[str],
    weight_col: str,
    partition_cols: Sequence[str] = (),
    out: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``weight_col`` over rows strictly before each row within its group (see ``weights_before``)."""
    return weights_before(df, order_cols, {out: weight_col}, partition_cols, num_partitions)


def weights_before(
    df: DataFrame,
    order_cols: Sequence[str],
    weights: Mapping[str, str],
    partition_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add sums over the rows strictly before each row within its group: a column for each of ``weights`` (name: summed column).

    ``order_cols`` must order the rows of a group totally (for example a
    distinct-value table).  Slices come from a range shuffle; the running sum
    inside a slice is a window keyed by the slice, so no task holds more than
    one slice of a hot group.
    """
    n = num_partitions or _shuffle_partitions(df)
    keys = [*(F.col(c).asc_nulls_first() for c in partition_cols), *_sort_cols(order_cols)]
    ranged = _materialize(df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()))
    totals = ranged.groupBy("_slice", *partition_cols).agg(*(F.sum(w).alias(f"_offset_{out}") for out, w in weights.items()))
    earlier_slices = Window.partitionBy(*partition_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({f"_offset_{out}": F.coalesce(F.sum(f"_offset_{out}").over(earlier_slices), F.lit(0)) for out in weights})
    earlier_rows = (
        Window.partitionBy("_slice", *partition_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumns({f"_local_{out}": F.coalesce(F.sum(w).over(earlier_rows), F.lit(0)) for out, w in weights.items()})
    joined = _null_safe_join(local, totals, ["_slice", *partition_cols])
    joined = joined.withColumns({out: F.col(f"_offset_{out}") + F.col(f"_local_{out}") for out in weights})
    return joined.drop("_slice", *(f"_{kind}_{out}" for kind in ("offset", "local") for out in weights))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    count_col: str | None = "n",
) -> DataFrame:
    """Linear-interpolation quantiles per group: the value at position (n-1)*q of the sorted values.

    Nulls are ignored; a group with no value is absent.  Exact for any data:
    rows collapse to distinct values with counts, positions come from
    ``weight_before``, and each wanted position is matched to the value whose
    run of copies covers it.
    """
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    distinct = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return quantiles_from_counts(distinct, "_v", "_c", quantiles, group_cols, count_col)


def quantiles_from_counts(
    distinct: DataFrame,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    count_col: str | None = "n",
) -> DataFrame:
    """``exact_quantiles`` for a table of distinct values with their counts (one row per group and value)."""
    distinct = distinct.select(*group_cols, F.col(value_col).alias("_v"), F.col(weight_col).alias("_c"))
    placed = weight_before(distinct, ["_v"], "_c", group_cols, out="_b")
    # Sizes come from the checkpointed placement, so the input is not read again.
    sizes = placed.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    wanted = sizes.select(
        *group_cols,
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(q)).alias("_qv")) for name, q in quantiles.items()])
        ).alias("_w"),
    ).select(*group_cols, "_n", "_w._q", "_w._qv")
    wanted = wanted.withColumn("_t", (F.col("_n") - 1) * F.col("_qv")).withColumn("_lo", F.floor("_t").cast("long"))
    wanted = wanted.withColumn("_frac", F.col("_t") - F.col("_lo")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1)
    )
    targets = wanted.select(
        *group_cols, "_q", "_frac", F.explode(F.array(F.struct(F.lit(0).alias("_side"), F.col("_lo").alias("_k")),
                                                      F.struct(F.lit(1).alias("_side"), F.col("_hi").alias("_k")))).alias("_s")
    ).select(*group_cols, "_q", "_frac", "_s._side", "_s._k")
    renamed = targets.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_q", "_frac", "_side", "_k")
    cond = (renamed["_k"] >= placed["_b"]) & (renamed["_k"] < placed["_b"] + placed["_c"])
    for g in group_cols:
        cond = cond & placed[g].eqNullSafe(renamed[f"_g_{g}"])
    matched = placed.join(renamed, cond, "inner").select(*group_cols, "_q", "_frac", "_side", "_v")
    per_q = matched.groupBy(*group_cols, "_q").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    per_q = per_q.withColumn("_val", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    result = per_q.groupBy(*group_cols).pivot("_q", list(quantiles)).agg(F.first("_val"))
    if count_col:
        if group_cols:
            result = _null_safe_join(result, sizes.withColumnRenamed("_n", count_col), list(group_cols))
        else:
            result = result.withColumn(count_col, sizes.select("_n").scalar())
    return result


def exact_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    out: str = "auc",
) -> DataFrame:
    """Exact ROC area per group: share of (positive, negative) pairs ranked correctly, ties half.

    Rows with a null score or label are ignored.  Null when a group lacks
    either class.  Scores collapse to distinct values with class counts, and
    the negatives below each score come from ``weight_before``.
    """
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    distinct = rows.groupBy(*group_cols, F.col(score_col).alias("_s")).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) != 1).alias("_neg")
    )
    placed = weight_before(distinct, ["_s"], "_neg", group_cols, out="_neg_below")
    pairs = placed.groupBy(*group_cols).agg(
        F.sum(F.col("_pos").cast("decimal(38,0)") * F.col("_neg_below").cast("decimal(38,0)")).alias("_wins"),
        F.sum(F.col("_pos").cast("decimal(38,0)") * F.col("_neg").cast("decimal(38,0)")).alias("_ties"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    denominator = F.col("_p").cast("double") * F.col("_n").cast("double")
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        (F.col("_wins").cast("double") + F.col("_ties").cast("double") / 2.0) / denominator,
    )
    return pairs.select(*group_cols, auc.alias(out))
