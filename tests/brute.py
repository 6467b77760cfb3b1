"""Brute-force versions of the landing parse, written with Python's csv module."""

from __future__ import annotations

import csv
import math
import re

import duckdb
import pandas as pd
import pyarrow as pa

from compare import TABLES

_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?|NaN")
HEADER = "transaction_id,customer_id,amount,timestamp,merchant"


def to_amount(text):
    if text is None:
        return None
    if text.strip() == "NaN":
        return math.nan
    return float(text) if _NUMBER.fullmatch(text) else None


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line else []


BRONZE_ARROW = pa.schema(
    [
        ("source_file", pa.string()), ("row_idx", pa.int32()), ("landed_at", pa.timestamp("us")),
        ("transaction_id", pa.string()), ("customer_id", pa.string()), ("amount", pa.float64()),
        ("transaction_date", pa.string()), ("merchant", pa.string()),
    ]
)


def parse_lines(lines: pd.DataFrame) -> pa.Table:
    """Bronze rows from landing lines, following the landing parse rules line by line."""
    out = []
    for name, grp in lines.sort_values(["file_name", "line_no"]).groupby("file_name", sort=False):
        idx = 0
        for r in grp.itertuples(index=False):
            if r.line_no == 1 or r.line == "":
                continue
            f = [None if v == "" else v for v in (split(r.line) + [None] * 5)[:5]]
            out.append((name, idx, r.file_modified, f[0], f[1], to_amount(f[2]), f[3], f[4]))
            idx += 1
    cols = list(zip(*out)) if out else [[] for _ in BRONZE_ARROW]
    return pa.table(
        [pa.array(list(c), type=f.type, from_pandas=False) for c, f in zip(cols, BRONZE_ARROW)], schema=BRONZE_ARROW
    )


def rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[table.column(i).to_pylist() for i in range(table.num_columns)]))


def malformed(line: str, padding: str = "") -> str | None:
    if line == "":
        return "empty"
    fields = split(line)
    if len(fields) != 5:
        return "field_count"
    if fields[2] != "" and not _DECIMAL.fullmatch(fields[2].strip(padding) if padding else fields[2]):
        return "bad_amount"
    return None


def connect(data_dir: str, **frames) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's tables as views, some replaced by the given frames."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if t not in frames:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, frame in frames.items():
        con.register(f"_{name}", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con
