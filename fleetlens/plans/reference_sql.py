"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each file ``sql/<query>.sql`` reads the raw tables registered as views under
their own names and applies the same cleaning as the jobs (one row per key,
NaN as null).  Tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("fleetlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("fleetlens.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
