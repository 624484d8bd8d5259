"""One machine with very many new readings costs the stream about their own size.  All values are made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from fleetlens.streaming.rolling import rolling_z, rolling_zscore_state


class State:
    exists = False

    def update(self, values):
        self.get, self.exists = values, True


def arrivals(n):
    rng = np.random.default_rng(5)
    temps = np.where(rng.random(n) < 0.1, np.nan, rng.normal(70, 9, n))
    times = pd.Timestamp("2024-03-01") + pd.to_timedelta(rng.integers(0, n // 3, n), unit="s")
    return pd.DataFrame({"reading_id": rng.permutation(n), "machine_id": 1, "ingested_at": times, "temperature_c": temps, "vibration_mms": temps / 50})


def test_a_busy_machine_is_scored_piece_by_piece():
    given, state, score = arrivals(150_000), State(), rolling_zscore_state()
    parts = [given[at : at + 10_000] for at in range(0, len(given), 10_000)]
    tracemalloc.start()
    found = []
    for batches in (parts[:9], parts[9:]):
        found += [out[["reading_id", "temp_zscore"]] for out in score((1,), iter(batches), state)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500 * len(given)
    both = [pd.concat(p).sort_values(["ingested_at", "reading_id"]) for p in (parts[:9], parts[9:])]
    ordered = pd.concat(both)
    got = pd.concat(found)
    assert got["reading_id"].tolist() == ordered["reading_id"].tolist()
    np.testing.assert_array_equal(got["temp_zscore"], rolling_z(ordered["temperature_c"].to_numpy(), 0, 50, 5))
