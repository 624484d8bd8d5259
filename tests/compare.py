"""Row-set comparison of Spark results with DuckDB results, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, decimal.Decimal):
        a = float(a)
    if isinstance(b, decimal.Decimal):
        b = float(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(b, float) and isinstance(a, int):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(_norm(x, 4))) for x in row)


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> tuple[bool, str]:
    """True when both lists hold the same rows in any order, floats equal up to ``tol``."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y)))]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return True, ""


def duckdb_rows(sql: str, tables_dir: str, names, columns: list[str]):
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    got_cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    index = [got_cols.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows], got_cols
