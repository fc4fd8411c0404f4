"""Helpers to compare a Spark DataFrame with rows from DuckDB, ignoring row order.

Doubles are compared with a relative tolerance: both engines sum in
different orders, so the last bits of a double sum legitimately differ.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = ("customer_feed", "branch_feed", "account_feed", "txn_feed", "feed_files", "group_members")
REL_TOL = 1e-9


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _exact(v):
    """The part of a value compared exactly (doubles are replaced by a marker)."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else ("inf" if v == math.inf else ("-inf" if v == -math.inf else "float"))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _exact(float(v))
    return v


def _floats(row) -> list[float]:
    return [float(v) for v in row if isinstance(v, float) and math.isfinite(v)]


def _key(row) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in (_exact(v) for v in row))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows; otherwise a short description."""
    groups: dict[tuple, list[list]] = defaultdict(lambda: [[], []])
    for side, rows in ((0, spark_rows), (1, duck_rows)):
        for r in rows:
            groups[_key(tuple(r))][side].append(sorted(_floats(tuple(r))))
    problems = []
    for key, (a, b) in groups.items():
        a.sort(), b.sort()
        same = len(a) == len(b) and all(
            len(x) == len(y) and all(math.isclose(p, q, rel_tol=REL_TOL, abs_tol=1e-9) for p, q in zip(x, y))
            for x, y in zip(a, b)
        )
        if not same:
            problems.append((key, a[:2], b[:2]))
    if not problems:
        return ""
    return f"spark={len(spark_rows)} duck={len(duck_rows)} groups differing={len(problems)}: {problems[:limit]}"
