"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("shop_orders", "order_lines", "payments", "member_orders", "news", "deposit_orders", "lexicon")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    """Rows as a multiset of tuples, floats rounded, nested lists as tuples."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
