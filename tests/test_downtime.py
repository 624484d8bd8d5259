"""Breakdowns across block edges.  All readings are made up for the test."""

from __future__ import annotations

import random

from fleetlens.operators import downtime
from tests.builders import BASE_TIME, reading, readings_df


def runs(flags):
    """Start and end minutes of unbroken runs of faults."""
    out, start = [], None
    for at, flag in flags:
        if flag and start is None:
            start = at
        elif not flag and start is not None:
            out.append((start, at))
            start = None
    return out + ([(start, None)] if start is not None else [])


def test_runs_that_cross_blocks_stay_whole(spark):
    rng, given, expected = random.Random(2), [], []
    for m in range(5):
        flags = [(at, int(rng.random() < 0.6)) for at in range(60)]
        given += [reading(100 * m + at, f"M{m}", m, at, fault_flag=flag) for at, flag in flags]
        expected += [(f"M{m}", *run) for run in runs(flags)]
    given += [reading(900, "M0", 0, 0, fault_flag=None), reading(901, None, None, 0, fault_flag=1)]
    rng.shuffle(given)
    minute = lambda t: None if t is None else int((t - BASE_TIME).total_seconds() // 60)
    log = downtime.breakdowns(readings_df(spark, given), block_rows=4).collect()
    assert sorted(((r["machine_name"], minute(r["started"]), minute(r["ended"])) for r in log), key=repr) == sorted(expected, key=repr)
