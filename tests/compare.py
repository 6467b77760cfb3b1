"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "txn_bronze", "landing_lines", "served_txns", "silver_totals", "served_totals",
    "txn_lookups", "history_requests", "events", "serving_log", "totals_log", "serving_batches",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, data_dir: str, sql: str, *, places: int = 6, money_tolerance: float = 0.0) -> int:
    """Assert equal multisets of rows (columns by name); returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a = Counter(tuple(_norm(v, places) for v in r) for r in got)
    b = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    if a != b and money_tolerance:
        only_a, only_b = sorted((a - b).elements(), key=repr), sorted((b - a).elements(), key=repr)
        assert len(only_a) == len(only_b), f"{len(only_a)} vs {len(only_b)} differing rows"
        for x, y in zip(only_a, only_b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert abs(u - v) <= money_tolerance, (x, y)
                else:
                    assert u == v, (x, y)
        return len(got)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert a == b, f"missing {missing} extra {extra} (got {len(got)}, want {len(expected)})"
    return len(got)
