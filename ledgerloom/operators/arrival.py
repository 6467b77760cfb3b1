"""Arrival order of raw rows and the copy of a repeated ID that survives.

Raw rows arrive in files; arrival order is (landed_at, source_file, row_idx).
It decides which copy of a repeated transaction ID survives deduplication
(the first) and which wins an upsert (the last).

Picking the first or last copy is a grouped ``min``/``max`` over a struct
whose leading fields are the arrival key.  Aggregates are computed partially
before the shuffle, so a hot ID (or the group of all NULL IDs) is reduced to
one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import number_rows
from ledgerloom.schemas import ARRIVAL_COLUMNS


def pick_by_arrival(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    *,
    last: bool = False,
    order: Sequence[str] = ARRIVAL_COLUMNS,
) -> DataFrame:
    """One whole row per key: the first (or last) in ``order``; NULL keys form one group."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    pick = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest])


def dedup_first_arrival(bronze: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Keep the first-arriving whole raw row per transaction ID; nothing else is filtered."""
    return pick_by_arrival(bronze, keys).select(*_bronze_order(bronze))


def dedup_last_arrival(bronze: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Keep the last-arriving whole raw row per transaction ID."""
    return pick_by_arrival(bronze, keys, last=True).select(*_bronze_order(bronze))


def _bronze_order(bronze: DataFrame) -> list[str]:
    lead = ["transaction_id", "source_file", "row_idx", "landed_at"]
    return lead + [c for c in bronze.columns if c not in lead]


def distinct_rows(bronze: DataFrame) -> DataFrame:
    """Drop identical copies of a raw row.

    Rows equal in (source_file, row_idx) are copies, identical in every
    column, so a distinct over the selected columns keeps one of each; it
    plans as a hash aggregate, where a keyed ``dropDuplicates`` would sort.
    """
    return bronze.distinct()


def arrival_sequence(bronze: DataFrame) -> DataFrame:
    """Each distinct raw row's 1-based position in arrival order, dense and global."""
    rows = distinct_rows(bronze.select("source_file", "row_idx", "landed_at"))
    numbered = number_rows(rows, ARRIVAL_COLUMNS, name="seq")
    return numbered.select("source_file", "row_idx", "seq")


# SQL cross-checks (DuckDB, over a view named txn_bronze).
# The first-arriving whole row per ID.
FIRST_ARRIVAL_SQL = """
SELECT transaction_id, source_file, row_idx, landed_at, customer_id, amount, transaction_date, merchant
FROM txn_bronze
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, row_idx) = 1
"""

# Dense arrival position of each distinct raw row.
ARRIVAL_SEQUENCE_SQL = """
SELECT source_file, row_idx, row_number() OVER (ORDER BY landed_at, source_file, row_idx) AS seq
FROM (SELECT DISTINCT source_file, row_idx, landed_at FROM txn_bronze)
"""
