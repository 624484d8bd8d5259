"""Lookup joins broadcast only a lookup proven small, and give the same rows either way."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import lookups
from fleetlens.operators.fleet import decode_faults
from tests.compare import same_rows
from tests.test_plans import plan_text


def _facts(spark):
    # Repeated keys, a null key and a key the lookup lacks.
    rows = [(i, [1, 1, 1, 2, None, 9][i % 6]) for i in range(60)]
    return spark.createDataFrame(rows, "reading_id long, fault_code int")


def _codes(spark):
    return spark.createDataFrame([(1, "Overheat"), (2, "Jam"), (3, "Leak")], "fault_code int, fault_type string")


def test_has_at_most_reads_a_bounded_prefix(spark):
    df = spark.range(10)
    assert lookups.has_at_most(df, 10)
    assert not lookups.has_at_most(df, 9)
    assert lookups.has_at_most(df.where(F.lit(False)), 0)


def test_small_lookup_is_broadcast(spark):
    joined = lookups.lookup_join(_facts(spark), _codes(spark), "fault_code")
    assert "BroadcastHashJoin" in plan_text(joined)


def test_lookup_past_the_bound_is_not_broadcast_and_gives_the_same_rows(spark):
    facts, codes = _facts(spark), _codes(spark)
    broadcast = lookups.lookup_join(facts, codes, "fault_code")
    shuffled = lookups.lookup_join(facts, codes, "fault_code", max_rows=2)
    assert "ResolvedHint (strategy=broadcast)" not in shuffled._jdf.queryExecution().analyzed().toString()
    cols = ["reading_id", "fault_code", "fault_type"]
    ok, why = same_rows(
        [tuple(r) for r in shuffled.select(*cols).collect()], [tuple(r) for r in broadcast.select(*cols).collect()]
    )
    assert ok, why
    assert shuffled.count() == facts.count()


def test_source_bounds_an_aggregated_lookup(spark):
    codes = _codes(spark)
    one_row = codes.agg(F.count(F.lit(1)).alias("n")).withColumn("fault_code", F.lit(1))
    hinted = lookups.lookup_side(one_row, source=codes, max_rows=3)
    assert "ResolvedHint (strategy=broadcast)" in hinted._jdf.queryExecution().analyzed().toString()
    side = lookups.lookup_side(one_row, source=codes, max_rows=2)
    assert "ResolvedHint (strategy=broadcast)" not in side._jdf.queryExecution().analyzed().toString()


def test_decode_faults_keeps_every_fault(spark):
    readings = spark.createDataFrame(
        [(1, "A", 1, 1), (2, "A", 9, 1), (3, None, 2, 1), (4, "B", 0, 0), (5, "B", None, 1)],
        "reading_id long, machine_name string, fault_code int, fault_flag int",
    )
    got = sorted(tuple(r) for r in decode_faults(readings, _codes(spark)).collect())
    assert got == [(1, "A", 1, "Overheat"), (2, "A", 9, None), (3, None, 2, "Jam"), (5, "B", None, None)]
