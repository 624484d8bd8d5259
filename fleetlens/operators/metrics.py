"""Classification metrics over predictions and labels, as one-pass aggregates.

Counts are ``count_if`` terms of a single aggregate (partial aggregation, no
shuffle of rows), and every ratio is 0 when undefined, as is usual for
precision, recall and F1.  ROC area is exact (see ``ordering.exact_auc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordering import exact_auc, weights_before


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    """Fault-class F1 = 2TP / (2TP + FP + FN), 0 when the denominator is 0."""
    return _safe_ratio(2 * tp, 2 * tp + fp + fn)


def confusion_counts(df: DataFrame, label: str, predicted: Column, group_cols=()) -> DataFrame:
    """tn, fp, fn, tp of a 0/1 prediction against a 0/1 label (label 1 is positive)."""
    y = F.col(label)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (predicted == 0)).alias("tn"),
        F.count_if((y == 0) & (predicted == 1)).alias("fp"),
        F.count_if((y == 1) & (predicted == 0)).alias("fn"),
        F.count_if((y == 1) & (predicted == 1)).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "fault_flag", p_col: str = "p", threshold: float = 0.5) -> DataFrame:
    """One row of tn, fp, fn, tp with a fault predicted when p >= threshold."""
    return confusion_counts(df, label, (F.col(p_col) >= threshold).cast("int"))


def f1_score(counts: DataFrame) -> DataFrame:
    """One row: the fault class's F1 from confusion counts."""
    return counts.select(f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Built from one row of confusion counts, so it costs nothing beyond them.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1 = _safe_ratio(2 * tp, 2 * tp + fp + fn)
    f1_0 = _safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _safe_ratio(s1, n), _safe_ratio(s0, n)

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("class"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("Normal", p0, r0, f1_0, s0),
        row("Fault", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _safe_ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    )
    return counts.select(F.inline(rows))


def roc_auc(df: DataFrame, label: str = "fault_flag", p_col: str = "p", group_cols=()) -> DataFrame:
    """Exact ROC area (ties count half); null when a class is missing."""
    return exact_auc(df, p_col, label, group_cols, out="auc")


def prediction_kpis(scored: DataFrame, label: str = "fault_flag", p_col: str = "p", high: float = 0.7) -> DataFrame:
    """One row: n, model F1 (p >= 0.5), rule F1, readings above the HIGH tier and missed faults."""
    y, p, rule = F.col(label), F.col(p_col), F.col("rule")
    labelled = scored.where(y.isNotNull())
    agg = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p >= 0.5)).alias("_tp"),
        F.count_if((y == 0) & (p >= 0.5)).alias("_fp"),
        F.count_if((y == 1) & (p < 0.5)).alias("_fn"),
        F.count_if((y == 1) & (rule == 1)).alias("_rtp"),
        F.count_if((y == 0) & (rule == 1)).alias("_rfp"),
        F.count_if((y == 1) & (rule == 0)).alias("_rfn"),
        F.count_if(p > high).alias("high_risk_n"),
    )
    return agg.select(
        "n",
        f1_expr(F.col("_tp"), F.col("_fp"), F.col("_fn")).alias("model_f1"),
        f1_expr(F.col("_rtp"), F.col("_rfp"), F.col("_rfn")).alias("rule_f1"),
        "high_risk_n",
        F.col("_fn").alias("missed_faults"),
    )


def compare_with_rules(rule_rows: DataFrame, model_rows: DataFrame, label: str = "fault_flag", p_col: str = "p") -> DataFrame:
    """Rule F1 over all labelled readings beside model F1 (p > 0.5) over the hold-out readings."""
    y = F.col(label)
    rule = F.col("rule")
    rule_side = rule_rows.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rule"),
        f1_expr(
            F.count_if((y == 1) & (rule == 1)), F.count_if((y == 0) & (rule == 1)), F.count_if((y == 1) & (rule == 0))
        ).alias("rule_f1"),
    )
    p = F.col(p_col)
    model_side = model_rows.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_model"),
        f1_expr(F.count_if((y == 1) & (p > 0.5)), F.count_if((y == 0) & (p > 0.5)), F.count_if((y == 1) & (p <= 0.5))).alias(
            "model_f1"
        ),
    )
    model = model_side.select(F.struct("n_model", "model_f1")).scalar()
    return rule_side.select("n_rule", "rule_f1", model["n_model"].alias("n_model"), model["model_f1"].alias("model_f1"))


def version_comparison(both: DataFrame, label: str = "fault_flag", p_col: str = "p", high: float = 0.7) -> DataFrame:
    """Per model_version: n, F1 at p >= 0.5, exact ROC area and readings above the HIGH tier."""
    y, p = F.col(label), F.col(p_col)
    counts = both.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        f1_expr(F.count_if((y == 1) & (p >= 0.5)), F.count_if((y == 0) & (p >= 0.5)), F.count_if((y == 1) & (p < 0.5))).alias(
            "f1"
        ),
        F.count_if(p > high).alias("high_risk_n"),
    )
    auc = exact_auc(both, p_col, label, ["model_version"], out="auc")
    return counts.join(auc, "model_version", "left").select("model_version", "n", "f1", "auc", "high_risk_n")


def best_thresholds(scored: DataFrame, group: str = "model_version", label: str = "fault_flag", p_col: str = "p") -> DataFrame:
    """Per group, the probability from which an alarm gives the highest F1, with its alarms, precision, recall and F1, and the F1 at 0.5.

    Every probability that occurs is tried: rows collapse to distinct values, and running sums over these
    say what each value would catch.  F1 is compared as a ratio of whole numbers, so only
    truly equal ones tie; of these the highest probability wins, which raises the fewest alarms.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(p_col).isNotNull())
    values = rows.groupBy(group, F.col(p_col).alias("threshold")).agg(F.count("*").alias("_n"), F.count_if(F.col(label) == 1).alias("_faults"))
    below = weights_before(values, ["threshold"], {"_n_below": "_n", "_faults_below": "_faults"}, [group])
    totals = rows.groupBy(group).agg(
        F.count("*").alias("_all"), F.count_if(F.col(label) == 1).alias("_positive"),
        F.count_if(F.col(p_col) >= 0.5).alias("_half"), F.count_if((F.col(p_col) >= 0.5) & (F.col(label) == 1)).alias("_half_tp"),
    )
    tried = below.join(F.broadcast(totals), group)  # one row for each group
    tp, alarms, positive = F.col("_positive") - F.col("_faults_below"), F.col("_all") - F.col("_n_below"), F.col("_positive")
    # F1 as 36 decimal digits, taken in two steps because ``div`` gives a long.
    tried = tried.withColumn("_den", alarms + positive).withColumn("_num", F.expr("cast(2 * (_positive - _faults_below) as decimal(19, 0)) * 1000000000000000000BD"))
    tried = tried.withColumn("_rest", F.expr("cast(_num % _den as decimal(19, 0)) * 1000000000000000000BD"))
    best = tried.groupBy(group).agg(F.max(F.struct(
        F.expr("_num div _den").alias("_f1"), F.expr("_rest div _den").alias("_more"), "threshold", alarms.alias("n_alarms"), tp.alias("tp"), positive.alias("positive"), "_half", "_half_tp"
    )).alias("_b")).select(group, "_b.*")
    return best.select(
        group, "threshold", "n_alarms",
        _safe_ratio(F.col("tp"), F.col("n_alarms")).alias("precision"),
        _safe_ratio(F.col("tp"), F.col("positive")).alias("recall"),
        _safe_ratio(2 * F.col("tp"), F.col("n_alarms") + F.col("positive")).alias("f1"),
        _safe_ratio(2 * F.col("_half_tp"), F.col("_half") + F.col("positive")).alias("f1_at_half"),
    )
