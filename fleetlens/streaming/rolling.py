"""Per-machine rolling z-scores for a stream, as an ``applyInPandasWithState`` function.

Row-count windows are not available on streams, so each machine keeps its
last 49 values of temperature and vibration as state.  Spark groups each
micro-batch by machine and calls the function once per machine with that
machine's new rows; the work is vectorised with NumPy over some thousand rows at a
time, so that a machine with millions of new rows costs only their own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

ROLLING_OUTPUT_SCHEMA = "reading_id long, machine_id long, temp_zscore double, vib_zscore double"
ROLLING_STATE_SCHEMA = "temps array<double>, vibs array<double>"

# A frame whose deviation is this small relative to its mean is constant.
_CONSTANT_TOLERANCE = 1e-12

#: Readings that are scored, and leave the function, together.
TOGETHER = 20_000


def rolling_z(values: np.ndarray, start: int, window_rows: int, min_values: int) -> np.ndarray:
    """z of values[start:] against the frame of each value and up to window_rows - 1 before it.

    NaN marks a missing value.  z is 0 with fewer than ``min_values`` values
    in the frame, a missing x, or a constant frame.
    """
    n = len(values)
    if n <= start:
        return np.zeros(0)
    padded = np.concatenate([np.full(window_rows - 1, np.nan), values])
    frames = np.lib.stride_tricks.sliding_window_view(padded, window_rows)[start:n]
    present = ~np.isnan(frames)
    count = present.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(present, frames, 0.0).sum(axis=1) / count
        dev = np.where(present, frames - mean[:, None], 0.0)
        std = np.sqrt((dev * dev).sum(axis=1) / (count - 1))
        x = values[start:n]
        z = (x - mean) / std
    constant = ~(std > _CONSTANT_TOLERANCE * np.maximum(1.0, np.abs(mean)))
    zero = np.isnan(x) | (count < min_values) | constant | ~np.isfinite(z)
    return np.where(zero, 0.0, z)


def _as_array(values) -> np.ndarray:
    if values is None:
        return np.zeros(0)
    return np.array([np.nan if v is None else v for v in values], dtype=float)


def _as_state(values: np.ndarray) -> list:
    return [None if np.isnan(v) else float(v) for v in values]


def _in_order(batches: Iterator[pd.DataFrame]) -> tuple[pd.Series, np.ndarray, np.ndarray]:
    """Ids, temperatures and vibrations in order of ingested_at, then reading_id, nulls last."""
    columns = ("ingested_at", "reading_id", "temperature_c", "vibration_mms")
    pieces = {c: [] for c in columns}
    for batch in batches:
        for c in columns:
            # A copy, so that the rest of the batch can go.
            pieces[c].append(batch[c].astype(float) if c in columns[2:] else batch[c].copy())
    times, ids, temps, vibs = (pd.concat(pieces.pop(c), ignore_index=True) for c in columns)
    order = np.lexsort((ids.fillna(0).to_numpy(), ids.isna(), times.to_numpy(), times.isna()))
    return ids.take(order), temps.to_numpy()[order], vibs.to_numpy()[order]


def rolling_zscore_state(window_rows: int = 50, min_values: int = 5):
    """The state function: new rows of one machine in, their z-scores out, last values kept."""
    keep = window_rows - 1

    def score(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        machine_id = key[0]
        if machine_id is None or pd.isna(machine_id):
            for batch in batches:
                yield pd.DataFrame(
                    {"reading_id": batch["reading_id"], "machine_id": None, "temp_zscore": 0.0, "vib_zscore": 0.0}
                )
            return
        ids, temps, vibs = _in_order(batches)
        if state.exists:
            old_t, old_v = state.get
            old_t, old_v = _as_array(old_t), _as_array(old_v)
        else:
            old_t, old_v = np.zeros(0), np.zeros(0)
        temps, vibs = np.concatenate([old_t, temps]), np.concatenate([old_v, vibs])
        state.update((_as_state(temps[-keep:]), _as_state(vibs[-keep:])))

        def scores(values: np.ndarray, start: int) -> np.ndarray:
            ahead = max(0, start - keep)
            return rolling_z(values[ahead : start + TOGETHER], start - ahead, window_rows, min_values)

        for at in range(0, len(ids), TOGETHER):
            yield pd.DataFrame(
                {
                    "reading_id": ids.iloc[at : at + TOGETHER].to_numpy(),
                    "machine_id": machine_id,
                    "temp_zscore": scores(temps, len(old_t) + at),
                    "vib_zscore": scores(vibs, len(old_v) + at),
                }
            )

    return score
