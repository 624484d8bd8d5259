"""The stratified split is exact, disjoint, stable and independent of partitioning."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from fleetlens.operators import training
from fleetlens.plans import model_jobs


def test_split_is_exact_and_keeps_the_fault_share(spark, tiny):
    split = model_jobs.stratified_split(spark, tiny).collect()
    n = len(split)
    test = [r for r in split if r["is_test"]]
    assert len(test) == math.ceil(0.2 * n)
    assert len({r["reading_id"] for r in split}) == n
    n1 = sum(r["fault_flag"] for r in split)
    t1 = sum(r["fault_flag"] for r in test)
    assert abs(t1 - len(test) * n1 / n) <= 1


def test_split_takes_smallest_digests_per_label(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "reading_id long, fault_flag int")
    got = {r["reading_id"]: r["is_test"] for r in training.stratified_split(df).collect()}
    for label in (0, 1):
        ids = sorted((i for i, y in rows if y == label), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        chosen = [i for i in ids if got[i]]
        assert chosen == ids[: len(chosen)]
    assert sum(got.values()) == 60


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 501)]
    a = training.stratified_split(spark.createDataFrame(rows, "reading_id long, fault_flag int").repartition(1))
    b = training.stratified_split(spark.createDataFrame(rows[::-1], "reading_id long, fault_flag int").repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_class_weights_sum_to_training_rows(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 201)]
    train = spark.createDataFrame(rows, "reading_id long, fault_flag int")
    weighted = training.with_weights(train, "fault_flag")
    assert weighted.agg(F.sum("w")).first()[0] == __import__("pytest").approx(200.0)
    boost = {r["label"]: r["boost_weight"] for r in training.class_weights(train).collect()}
    assert boost == {0: 1.0, 1: 10.0}


def test_standardized_training_rows_have_unit_scale(spark, tiny):
    scaled = model_jobs.standardize_features(spark, tiny)
    split = model_jobs.stratified_split(spark, tiny)
    train = scaled.join(split.where(~F.col("is_test")), "reading_id")
    stats = train.agg(F.avg("temperature_c"), F.stddev_samp("temperature_c")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9


def test_cut_off_is_found_however_few_rows_are_sorted(spark):
    keys = spark.range(3000).selectExpr("id as reading_id", "int(id % 3 = 0) as label", "md5(string(id % 2900)) as _h")
    rows = sorted((r["label"], r["_h"], r["reading_id"]) for r in keys.collect())
    by_label = {v: [r[1:] for r in rows if r[0] == v] for v in (0, 1)}
    for few in (1, 50, 10_000):
        for seats in ({0: 1, 1: 1000}, {0: 777, 1: 0}, {0: 0, 1: 0}, {0: 2000, 1: 5}):
            expected = {v: by_label[v][n - 1] for v, n in seats.items() if n}
            assert training._last_held_out(keys, "label", seats, few) == expected
