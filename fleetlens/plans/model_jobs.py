"""Model jobs: train, compare, evaluate, score and round-trip the fault classifiers.

Training data is the feature table (full layout, eleven features) or the
readings renamed to the compact layout (six features).  The eligible rows
are stored once and their exact split is a test of each row, so fitting, scoring and the
metrics do not re-run the feature windows.  Fitted pipelines are saved by
name in the fleet's model store, where later jobs and applications find them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import rule_fires
from fleetlens.operators import features, metrics, risk, training
from fleetlens.operators.training import BoostParams, ForestParams, LogisticParams
from fleetlens.plans import feature_jobs
from fleetlens.schema import COMPACT_FEATURES, FULL_FEATURES, SENSORS
from fleetlens.session import materialize, new_output_dir, stored
from fleetlens.sources import tables
from fleetlens.sources.models import ModelStore, fleet_models

FOREST_NAME = "fault_model"
COMPACT_FOREST_NAME = "compact_fault_model"
_NORMALIZE_COLUMNS = ["timestamp", "machine_id", "temperature_c", "pressure_bar", "cycle_time_s", "output_rate_uph", "fault_flag"]
COMPACT_MODELS = ("lr", "rf", "xgb")


def full_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible feature-table rows (eleven features and label present) with is_test and rule."""
    table = feature_jobs.feature_table(spark, tables_dir)
    eligible = training.eligible_rows(table, FULL_FEATURES, "fault_flag").select(
        "reading_id", "machine_name", *FULL_FEATURES, "fault_flag"
    )
    return training.stratified_split(eligible).withColumn("rule", rule_fires().cast("int"))


def compact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in compact names with compact features, eligible rows only, with is_test."""
    compact = features.compact_features(features.normalize_layout(tables.readings(spark, tables_dir, _NORMALIZE_COLUMNS)))
    names = tables.readings(spark, tables_dir, ["machine_name"])
    eligible = training.eligible_rows(compact, COMPACT_FEATURES, "failure").join(names, "reading_id")
    return training.stratified_split(eligible, label="failure")


def _holdout_metrics(test_scores: DataFrame, label: str) -> DataFrame:
    counts = metrics.confusion_counts(test_scores, label, (F.col("probability") > 0.5).cast("int"))
    auc = metrics.roc_auc(test_scores, label=label, p_col="probability")
    return counts.withColumn("auc", auc.select("auc").scalar())


@dataclass
class ForestRun:
    model: PipelineModel
    split: DataFrame
    test_scores: DataFrame
    summary: DataFrame
    report: DataFrame
    importances: DataFrame
    confusion: DataFrame


def run_fault_forest(
    spark: SparkSession, tables_dir: str, params: ForestParams = ForestParams(), models: ModelStore | None = None
) -> ForestRun:
    """Split, fit the weighted forest, save it, and evaluate it on the hold-out."""
    split = full_split(spark, tables_dir)
    train = training.with_weights(split.where(~F.col("is_test")), "fault_flag", "balanced")
    model = training.fit(training.forest_pipeline(FULL_FEATURES, "fault_flag", params), train)
    (models or fleet_models(spark, tables_dir)).save(FOREST_NAME, model)
    test_scores = training.score(model, split.where(F.col("is_test")))
    test_scores = materialize(test_scores.select("reading_id", "fault_flag", "probability"))
    # One row read by both the summary and the per-class report: computed once.
    held = materialize(_holdout_metrics(test_scores, "fault_flag"))
    rule_side = split.agg(
        F.struct(
            metrics.f1_expr(
                F.count_if((F.col("fault_flag") == 1) & (F.col("rule") == 1)),
                F.count_if((F.col("fault_flag") == 0) & (F.col("rule") == 1)),
                F.count_if((F.col("fault_flag") == 1) & (F.col("rule") == 0)),
            ).alias("rule_f1"),
            F.count_if(~F.col("is_test")).alias("n_train"),
            F.count_if(F.col("is_test")).alias("n_test"),
        )
    ).scalar()
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    summary = held.withColumns(
        {"rule_f1": rule_side["rule_f1"], "n_train": rule_side["n_train"], "n_test": rule_side["n_test"]}
    ).select(
        "n_train",
        "n_test",
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0)).alias("recall"),
        metrics.f1_expr(tp, fp, fn).alias("f1"),
        F.col("auc").alias("roc_auc"),
        "rule_f1",
    )
    report = metrics.classification_report(held.select("tn", "fp", "fn", "tp"))
    importances = training.feature_importances(spark, model, top=6)
    return ForestRun(model, split, test_scores, summary, report, importances, held.select("tn", "fp", "fn", "tp"))


def train_fault_forest(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Train and save the forest; the per-class report and top importances are written beside the summary, and so is the confusion matrix."""
    run = run_fault_forest(spark, tables_dir)
    out = report_dir or new_output_dir(spark, "fault_forest_report")
    run.report.write.mode("overwrite").parquet(f"{out}/classification_report")
    run.confusion.write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    run.importances.write.mode("overwrite").parquet(f"{out}/feature_importances")
    return run.summary


def saved_forest(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The fleet's saved forest, trained first if none was saved."""
    try:
        return fleet_models(spark, tables_dir).load(FOREST_NAME)
    except training.ModelNotTrainedError:
        return run_fault_forest(spark, tables_dir).model


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the forest, and return its hold-out scores: reading_id, probability, prediction (p > 0.5)."""
    scored = run_fault_forest(spark, tables_dir).test_scores
    return scored.select("reading_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def top_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six largest impurity importances of the saved forest."""
    return training.feature_importances(spark, saved_forest(spark, tables_dir), top=6)


def model_round_trip(spark: SparkSession, tables_dir: str, name: str = "round_trip") -> DataFrame:
    """Save the forest under another name, load it back and score the hold-out with both."""
    model, models = saved_forest(spark, tables_dir), fleet_models(spark, tables_dir)
    models.save(name, model)
    loaded = models.load(name)
    test = full_split(spark, tables_dir).where(F.col("is_test")).select("reading_id", *FULL_FEATURES)
    before = training.score(model, test, "prob_before").select("reading_id", "prob_before")
    after = training.score(loaded, test, "prob_after").select("reading_id", "prob_after")
    return before.join(after, "reading_id")


def evaluate_saved_model(spark: SparkSession, tables_dir: str, models: ModelStore | None = None) -> DataFrame:
    """Classification report (p > 0.5) and exact ROC area of the saved forest over all eligible rows.

    Fails with ModelNotTrainedError when ``models``, by default the fleet's
    store, holds no forest.
    """
    model = (models or fleet_models(spark, tables_dir)).load(FOREST_NAME)
    table = feature_jobs.feature_table(spark, tables_dir)
    eligible = training.eligible_rows(table, FULL_FEATURES, "fault_flag")
    scored = materialize(training.score(model, eligible).select("fault_flag", "probability"))
    counts = metrics.confusion_counts(scored, "fault_flag", (F.col("probability") > 0.5).cast("int"))
    report = metrics.classification_report(counts)
    auc = metrics.roc_auc(scored, label="fault_flag", p_col="probability").select(
        F.lit("roc_auc").alias("class"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.col("auc").alias("f1"),
        F.lit(None).cast("long").alias("support"),
    )
    return report.unionByName(auc)


def score_readings_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score every reading with the saved forest, write the scores and return them read back."""
    model = saved_forest(spark, tables_dir)
    table = feature_jobs.feature_table(spark, tables_dir)
    scored = training.score(model, table, "ml_prob").select(
        "reading_id", "ml_prob", (F.col("ml_prob") >= 0.5).cast("int").alias("ml_pred")
    )
    out = target or new_output_dir(spark, "scored_readings")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 80/20 stratified split of complete readings, seed 42."""
    readings = tables.readings(spark, tables_dir, ["fault_flag", *SENSORS])
    eligible = training.eligible_rows(readings, SENSORS, "fault_flag").select("reading_id", "fault_flag")
    return training.stratified_split(eligible).select("reading_id", "fault_flag", "is_test")


def _sensor_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = tables.readings(spark, tables_dir, ["fault_flag", *SENSORS])
    eligible = training.eligible_rows(readings, SENSORS, "fault_flag").select("reading_id", "fault_flag", *SENSORS)
    return training.stratified_split(eligible)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors centred and scaled with training-row statistics."""
    scaled = training.standardize_features(_sensor_split(spark, tables_dir), SENSORS)
    return scaled.select("reading_id", *SENSORS)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced and boosting weights per label from the training rows."""
    train = _sensor_split(spark, tables_dir).where(~F.col("is_test"))
    return training.class_weights(train, "fault_flag")


def _compact_pipeline(name: str, total_weight: float, forest: ForestParams, logistic: LogisticParams, boost: BoostParams):
    if name == "lr":
        return training.logistic_pipeline(COMPACT_FEATURES, "failure", total_weight, logistic)
    if name == "rf":
        return training.forest_pipeline(COMPACT_FEATURES, "failure", forest)
    if name == "xgb":
        return training.boosted_pipeline(COMPACT_FEATURES, "failure", boost)
    raise ValueError(f"unknown model {name!r}; choose from {COMPACT_MODELS}")


def fit_compact_model(
    split: DataFrame,
    name: str,
    forest: ForestParams = ForestParams(),
    logistic: LogisticParams = LogisticParams(),
    boost: BoostParams = BoostParams(),
) -> PipelineModel:
    """Fit one compact-feature model on the training rows with its class weights."""
    train_rows = split.where(~F.col("is_test"))
    kind = "boost" if name == "xgb" else "balanced"
    train = training.with_weights(train_rows, "failure", kind, boost.fault_weight)
    total_weight = 0.0
    if name == "lr":
        total_weight = float(train.agg(F.sum("w")).first()[0])
    return training.fit(_compact_pipeline(name, total_weight, forest, logistic, boost), train)


def _compact_test_scores(model: PipelineModel, split: DataFrame) -> DataFrame:
    scored = training.score(model, split.where(F.col("is_test")))
    return scored.select("reading_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def _machine_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """machine_name and p of all complete rows, scored once for all reports."""
    return stored(training.score(model, rows, "p").where(F.col("p").isNotNull()).select("machine_name", "p"), "machine_scores")


def compact_model(spark: SparkSession, tables_dir: str, name: str, split: DataFrame) -> PipelineModel:
    """Fit the compact-feature model ``name`` and save it under its own name."""
    model = fit_compact_model(split, name)
    fleet_models(spark, tables_dir).save(f"compact_{name}", model)
    return model


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of the L2 logistic regression on the six compact features."""
    split = compact_split(spark, tables_dir)
    return _compact_test_scores(compact_model(spark, tables_dir, "lr", split), split)


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of the gradient-boosted trees on the six compact features."""
    split = compact_split(spark, tables_dir)
    return _compact_test_scores(compact_model(spark, tables_dir, "xgb", split), split)


def run_compact_forest(
    spark: SparkSession, tables_dir: str, params: ForestParams = ForestParams(), models: ModelStore | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit and save the forest on compact-layout readings; its hold-out scores, and reports by name.

    The layout has no key: readings go by their place in order of time.
    """
    numbered = features.compact_features(feature_jobs.order_readings(spark, tables_dir)).withColumnRenamed("row_index", "reading_id")
    numbered = materialize(numbered.withColumn("machine_name", F.col("machine_id")))
    split = training.stratified_split(training.eligible_rows(numbered, COMPACT_FEATURES, "failure"), label="failure")
    model = fit_compact_model(split, "rf", forest=params)
    (models or fleet_models(spark, tables_dir)).save(COMPACT_FOREST_NAME, model)
    test = materialize(training.score(model, split.where("is_test")).select("reading_id", "machine_id", "failure", "probability"))
    held = materialize(_holdout_metrics(test, "failure"))
    everything = _machine_scores(model, numbered)
    reports = {
        "classification_report": metrics.classification_report(held.select("tn", "fp", "fn", "tp")),
        "holdout": held.select(metrics.f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"), F.col("auc").alias("roc_auc")),
        "worst_risk_decisions": risk.worst_risk_decisions(everything),
        "risk_bottlenecks": risk.risk_bottlenecks(everything),
    }
    return test, reports


def train_compact_forest(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Train the default model on compact-layout readings and return its hold-out scores.

    Its quality and the machine decisions from its scores on all complete readings are written beside.
    """
    test, reports = run_compact_forest(spark, tables_dir)
    out = report_dir or new_output_dir(spark, "compact_forest_report")
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    prediction = (F.col("probability") > 0.5).cast("int").alias("prediction")
    return test.select(F.col("reading_id").alias("row_index"), "machine_id", "failure", "probability", prediction)


@dataclass
class Comparison:
    results: DataFrame
    best: str
    worst_risk: DataFrame
    risk_bottlenecks: DataFrame


def run_model_comparison(spark: SparkSession, tables_dir: str, models=COMPACT_MODELS) -> Comparison:
    """Fit each model on one shared split, rank by hold-out F1, reload the best.

    Ties in F1 go to the earlier model in ``models``.  Every model is saved
    under its own name.
    """
    split = compact_split(spark, tables_dir)
    rows = []
    for name in models:
        model = compact_model(spark, tables_dir, name, split)
        scores = materialize(_compact_test_scores(model, split).join(split.select("reading_id", "failure"), "reading_id"))
        held = _holdout_metrics(scores, "failure").select(
            F.lit(name).alias("model"),
            (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
            metrics.f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
            F.col("auc").alias("roc_auc"),
        )
        rows.append(held.first())
    order = {name: i for i, name in enumerate(models)}
    best = min(rows, key=lambda r: (-r["f1"], order[r["model"]]))["model"]
    results = spark.createDataFrame(
        [(r["model"], r["n_test"], r["f1"], r["roc_auc"], r["model"] == best) for r in rows],
        "model string, n_test long, f1 double, roc_auc double, is_best boolean",
    )
    best_model = fleet_models(spark, tables_dir).load(f"compact_{best}")
    everything = features.compact_features(features.normalize_layout(tables.readings(spark, tables_dir, _NORMALIZE_COLUMNS)))
    names = tables.readings(spark, tables_dir, ["machine_name"])
    scored = _machine_scores(best_model, everything.join(names, "reading_id"))
    return Comparison(results, best, risk.worst_risk_decisions(scored), risk.risk_bottlenecks(scored))


def train_and_compare_models(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Compare lr, rf and xgb on the compact features; the best model's risk decisions are written beside."""
    comparison = run_model_comparison(spark, tables_dir)
    out = report_dir or new_output_dir(spark, "model_comparison")
    comparison.worst_risk.write.mode("overwrite").parquet(f"{out}/worst_risk_decisions")
    comparison.risk_bottlenecks.write.mode("overwrite").parquet(f"{out}/risk_bottlenecks")
    return comparison.results


def forest_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the forest, and return its per-class report on the stratified hold-out, predicting a fault at p > 0.5."""
    return run_fault_forest(spark, tables_dir).report


def best_model_risk_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's worst-risk decision from the best compact-feature model, scored on all readings."""
    return run_model_comparison(spark, tables_dir).worst_risk
