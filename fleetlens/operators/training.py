"""Fault classifiers on Spark MLlib: exact stratified split, weights, fitting, scoring and persistence.

Training runs as distributed fits, those of trees by ``tree_learning``.  Spark's driver only
receives model parameters and metric scalars; rows never leave the executors.

* The hold-out split is exact and deterministic: each label gets its share of
  ceil(0.2 n) seats by largest remainder, and the rows with the smallest
  seeded md5 digests take them.  Only their cut-off is searched for, by counting: no
  row is sorted or moved, and a label may hold most rows.
* A fitted model is a ``PipelineModel`` that carries its own feature
  assembly, so scoring needs only the raw feature columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.tree_learning import TreeLearner
from fleetlens.operators.tree_scoring import TreeModel, fault_probability
from fleetlens.schema import SENSORS
from fleetlens.session import stored

SPLIT_SEED = 42
TEST_FRACTION = 0.2


class ModelNotTrainedError(FileNotFoundError):
    """Raised when a saved model is requested that was never trained."""


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings: 200 trees, depth 12, 4 rows per leaf, sqrt features."""

    num_trees: int = 200
    max_depth: int = 12
    min_instances_per_node: int = 4
    feature_subset: str = "sqrt"
    max_bins: int = 128
    seed: int = 42


@dataclass(frozen=True)
class LogisticParams:
    """L2 logistic regression with strength 1 per unit of total weight, up to 500 iterations."""

    max_iter: int = 500
    strength: float = 1.0


@dataclass(frozen=True)
class BoostParams:
    """Gradient-boosted trees: 300 rounds, depth 6, rate 0.05, 80% rows and features, fault weight 10."""

    rounds: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    fault_weight: float = 10.0
    max_bins: int = 128
    seed: int = 42


def eligible_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows with every feature and the label present."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def _split_digest(seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("reading_id").cast("string")))


def stratified_split(
    eligible: DataFrame, label: str = "fault_flag", test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add is_test: an exact stratified hold-out of ceil(test_fraction * n) rows.

    Label l with n_l rows gets floor(t * n_l / n) seats; leftover seats go by
    largest fractional part, ties to the larger label.  Within a label the
    rows with the smallest md5 of '<seed>:<reading_id>' are held out (ties to
    the smaller reading_id).  The result does not depend on row order or
    partitioning.  reading_id must be unique; no row is sorted or moved.
    """
    frac = Fraction(test_fraction).limit_denominator(10**6)
    num, den = frac.numerator, frac.denominator
    rows = stored(eligible, "eligible_rows")
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nl"))
    seats = counts.withColumn("_n", counts.agg(F.sum("_nl")).scalar())
    seats = seats.withColumn("_t", F.expr(f"(cast(_n as decimal(25, 0)) * {num} + {den - 1}) div {den}"))
    seats = seats.withColumn("_quota", F.expr("cast(_t as decimal(19, 0)) * cast(_nl as decimal(19, 0))"))
    seats = seats.withColumn("_floor", F.expr("_quota div _n")).withColumn(
        "_rem", F.expr("_quota - cast(_floor as decimal(19, 0)) * cast(_n as decimal(19, 0))")
    )
    # The label table has one row per label value, so this window is tiny.
    by_remainder = Window.orderBy(F.col("_rem").desc(), F.col(label).desc())
    seats = seats.withColumn("_rank", F.row_number().over(by_remainder)).withColumn(
        "_left", F.col("_t") - F.sum("_floor").over(Window.partitionBy())
    )
    seats = {r[0]: r[1] for r in seats.select(label, F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0)).collect()}
    last = _last_held_out(rows.select(label, "reading_id", _split_digest(seed).alias("_h")), label, seats)
    held = F.lit(False)
    for value, (digest, reading_id) in last.items():
        own = _split_digest(seed)
        within = (own < digest) | ((own == digest) & (F.col("reading_id") <= reading_id))
        held = F.when(F.col(label) == value, within).otherwise(held)
    return rows.withColumn("is_test", held)


def _last_held_out(keys: DataFrame, label: str, seats: dict[int, int], few: int = 10_000) -> dict[int, tuple[str, int]]:
    """For each label with seats, the digest and id of the row that takes the last one, in order of ``_h``, then reading_id.

    Rows are counted by the first digits of their digest.  Only those that share them with the
    wanted row are looked at again, with more digits, until few are left to sort.
    """
    wanted, digits, crowd = {value: ("", n) for value, n in seats.items() if n}, 0, few + 1
    while wanted:
        inside = F.lit(False)
        for value, (prefix, _) in wanted.items():
            inside = inside | ((F.col(label) == value) & F.col("_h").startswith(prefix))
        near = keys.where(inside)
        rank = F.lit(None).cast("long")
        for value, (_, n) in wanted.items():
            rank = F.when(F.col(label) == value, F.lit(n)).otherwise(rank)
        if crowd <= few or digits == 32:
            place = F.row_number().over(Window.partitionBy(label).orderBy("_h", "reading_id"))
            return {r[label]: (r["_h"], r["reading_id"]) for r in near.withColumn("_at", place).where(F.col("_at") == rank).collect()}
        digits += 4
        counts = near.groupBy(label, F.substring("_h", 1, digits).alias("_prefix")).agg(F.count("*").alias("_n"))
        through = F.sum("_n").over(Window.partitionBy(label).orderBy("_prefix"))  # 65,536 rows for each label at most
        found = counts.withColumn("_through", through).where((F.col("_through") >= rank) & (F.col("_through") - F.col("_n") < rank)).withColumn("_left", rank - F.col("_through") + F.col("_n")).collect()
        wanted, crowd = {r[0]: (r["_prefix"], r["_left"]) for r in found}, max(r["_n"] for r in found)
    return {}


def standardize_features(split: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Replace each feature by (x - train mean) / train sample deviation, 0 when that deviation is 0."""
    train = split.where(~F.col("is_test"))
    stats = train.agg(
        F.struct(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_samp(f).alias(f"s_{f}") for f in features])
    ).scalar()
    scaled = {
        f: F.when(stats[f"s_{f}"] == 0, F.lit(0.0)).otherwise((F.col(f) - stats[f"m_{f}"]) / stats[f"s_{f}"])
        for f in features
    }
    return split.withColumns(scaled)


def class_weights(train: DataFrame, label: str = "fault_flag", fault_weight: float = 10.0) -> DataFrame:
    """Per label: training rows, balanced weight total / (2 n), and the boosting weight."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "label",
        "n",
        (total / (2.0 * F.col("n"))).alias("balanced_weight"),
        F.when(F.col("label") == 1, F.lit(fault_weight)).otherwise(F.lit(1.0)).alias("boost_weight"),
    )


def with_weights(train: DataFrame, label: str, kind: str = "balanced", fault_weight: float = 10.0) -> DataFrame:
    """Training rows with a weight column ``w`` from ``class_weights``."""
    weights = class_weights(train, label, fault_weight)
    column = "balanced_weight" if kind == "balanced" else "boost_weight"
    lookup = F.broadcast(weights.select(F.col("label").alias("_wl"), F.col(column).alias("w")))
    return train.join(lookup, F.col(label).cast("int") == F.col("_wl")).drop("_wl")


def _assembler(features: Sequence[str]) -> list:
    return [
        VectorAssembler(inputCols=list(features), outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True),
    ]


def _named_outputs(estimator):
    """Route the estimator's output columns to private names, dropped after scoring."""
    return estimator.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction")


def forest_pipeline(features: Sequence[str], label: str, params: ForestParams = ForestParams()) -> Pipeline:
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol=label,
        weightCol="w",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy=params.feature_subset,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    return Pipeline(stages=[*_assembler(features), TreeLearner(_named_outputs(forest))])


def logistic_pipeline(features: Sequence[str], label: str, total_weight: float, params: LogisticParams = LogisticParams()) -> Pipeline:
    logistic = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        weightCol="w",
        maxIter=params.max_iter,
        regParam=1.0 / (params.strength * total_weight),
        elasticNetParam=0.0,
        standardization=False,
    )
    return Pipeline(stages=[*_assembler(features), _named_outputs(logistic)])


def boosted_pipeline(features: Sequence[str], label: str, params: BoostParams = BoostParams()) -> Pipeline:
    boosted = GBTClassifier(
        featuresCol="_features",
        labelCol=label,
        weightCol="w",
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset,
        lossType="logistic",
        maxBins=params.max_bins,
        seed=params.seed,
    )
    return Pipeline(stages=[*_assembler(features), TreeLearner(_named_outputs(boosted))])


def canonical_layout(df: DataFrame, key: str = "reading_id") -> DataFrame:
    """Rows hash-partitioned and sorted on the key, whatever order they arrived in.

    Sums of decimals depend on the order of the rows, so a fixed layout makes a fit reproducible.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, key).sortWithinPartitions(key)


def fit(pipeline: Pipeline, train: DataFrame, key: str = "reading_id") -> PipelineModel:
    """Fit on the training rows.

    Trees are learned from the rows as they lie.  Other models get a canonical layout,
    persisted so that its lineage runs once.
    """
    from fleetlens.session import work_dir

    work_dir(train.sparkSession)
    if isinstance(pipeline.getStages()[-1], TreeLearner):
        return pipeline.fit(train)
    cached = (canonical_layout(train, key) if key in train.columns else train).persist()
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def score(model: PipelineModel, df: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Add the model's fault probability; rows missing a feature get null."""
    features = model.stages[0].getInputCols()
    complete = None
    for f in features:
        term = F.col(f).isNotNull()
        complete = term if complete is None else complete & term
    last, p = model.stages[-1], None
    if isinstance(last, TreeModel):
        p = fault_probability(df.sparkSession, last, vector_to_array("_features"))
    scored = (model if p is None else PipelineModel(model.stages[:-1])).transform(df)
    out = scored.withColumn(prob_col, F.when(complete, vector_to_array("_probability")[1] if p is None else p))
    return out.drop("_raw_features", "_features", "_raw", "_probability", "_prediction")


def feature_importances(spark: SparkSession, model: PipelineModel, top: int | None = 6) -> DataFrame:
    """The forest's impurity importances by feature, largest first (ties by feature order)."""
    features = model.stages[0].getInputCols()
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(enumerate(importances), key=lambda kv: (-kv[1], kv[0]))
    rows = [(rank + 1, features[i], float(v)) for rank, (i, v) in enumerate(ranked)]
    if top is not None:
        rows = rows[:top]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def save_model(model: PipelineModel, path: str) -> str:
    """Save the fitted pipeline (with its feature assembly), replacing any model at that path."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; raise ModelNotTrainedError when there is none, and any other read error as it is."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        if not re.search("does not exist|PATH_NOT_FOUND|No such file", str(err)):
            raise
        raise ModelNotTrainedError(f"the model to be read from {path} is not trained yet") from err
