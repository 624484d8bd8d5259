"""Joins of large tables with lookup tables (fault codes, repair advice).

A lookup is broadcast only after a check that it is small: a count over
``limit(max_rows + 1)``, in which every task stops after ``max_rows + 1``
rows, so the check never reads more of the lookup than the join itself would
(and for a small lookup, the whole of it once).  A lookup past the bound is
joined with an ordinary shuffle on the key instead, where AQE's skew handling
splits hot keys.  Lookup keys
are few and heavily repeated in the facts (most readings share a handful of
fault codes), so the broadcast path, which never shuffles the facts, is the
one that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be broadcast to every executor.
DEFAULT_MAX_LOOKUP_ROWS = 1_000_000
# Bytes that those rows may hold, written as JSON.
MAX_LOOKUP_BYTES = 64 << 20


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; each task stops reading after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def is_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_LOOKUP_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes."""
    size = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and held <= max_bytes


def lookup_side(lookup: DataFrame, source: DataFrame | None = None, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when ``source`` (default: the lookup itself) is within ``max_rows`` and MAX_LOOKUP_BYTES.

    ``source`` is the table the lookup was built from when the lookup is an
    aggregate of it (its rows then bound the lookup's size).
    """
    bounded = is_small(lookup if source is None else source, max_rows)
    return F.broadcast(lookup) if bounded else lookup


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    source: DataFrame | None = None,
    max_rows: int = DEFAULT_MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Join ``facts`` with ``lookup`` on ``on``: broadcast when the lookup is proven small, shuffled otherwise."""
    return facts.join(lookup_side(lookup, source, max_rows), on, how)
