"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "customer_events", "event_messages", "webhooks", "customer_counters", "segment_membership",
    "account_metrics", "campaigns", "decision_log", "reward_log", "bandit_policy",
    "training_samples", "feature_store",
)


def duckdb_rows(data_dir: str, sql: str, extra: Iterable[str] = ()) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``data_dir``, and ``extra`` ones, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLES, *extra):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), places)
    return v


def normalized(rows, places: int = 6) -> Counter:
    """Multiset of rows with floats rounded, instants in epoch ms and ints as floats."""
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, ref_rows, places: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in the reference)."""
    a, b = normalized(spark_rows, places), normalized(ref_rows, places)
    return a - b, b - a
