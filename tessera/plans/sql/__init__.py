"""Reference SQL (DuckDB dialect) stating the result of queries that SQL can express.

Each ``<query>.sql`` reads the tables as views of their own names and fixes the
sample evaluation time 2026-12-01 00:00:00 UTC.  Tests compare each job with
its reference SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
