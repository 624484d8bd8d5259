"""Bodies that only look like good JSON or numbers; all are made up for the test."""

from __future__ import annotations

import json
from fleetlens.operators.training import stratified_split


def test_seats_are_exact_for_each_label(spark):
    rows = spark.range(1003).selectExpr("id as reading_id", "cast(id % 10 = 0 as int) as fault_flag")
    held = {r["fault_flag"]: r["count"] for r in stratified_split(rows).where("is_test").groupBy("fault_flag").count().collect()}
    assert held == {0: 181, 1: 20} or held == {0: 180, 1: 21}
