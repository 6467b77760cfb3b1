"""Serving loads into a keyed store that Spark reaches through a connector.

A connector is named by its format and finds its table by options, for a
keyspace-and-table store ``{"keyspace": "dev", "table": "customer_transactions"}``;
file formats take a path instead or as an option.  The store itself replaces rows
of the same key.  Since it does not promise an order of writes, each key is sent
once, with the values that must win.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.arrival import pick_by_arrival
from ledgerloom.operators.serving import latest_silver_per_key, reject_null_keys
from ledgerloom.schemas import ARRIVAL_COLUMNS, RAW_COLUMNS, TOTALS_COLUMNS, TOTALS_KEY, TXN_KEY
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_table, table_path, write_table

log = logging.getLogger("ledgerloom")


@dataclass(frozen=True)
class StoreTable:
    """A table behind a connector, known by format, options and, if the format wants one, a path."""

    fmt: str
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def add(self, rows: DataFrame, stage: str) -> int:
        """Send ``rows`` to the table, which keeps what it has, and return how many were sent."""
        return write_table(rows, self.path, mode="append", fmt=self.fmt, options=self.options, stage=stage)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        return reader.load(self.path) if self.path is not None else reader.load()


def _keyed(rows: DataFrame, keys: Sequence[str], drop_null_keys: bool, stage: str) -> DataFrame:
    rows, dropped = reject_null_keys(rows, keys, drop=drop_null_keys)
    log.info("%s: %d rows without a key left out", stage, dropped)
    return rows


def send_transactions(bronze: DataFrame, target: StoreTable, *, drop_null_keys: bool = False) -> int:
    """Send each ID's last-arriving raw row; a NULL ID fails the load unless such rows may be dropped."""
    rows = _keyed(bronze.select(*ARRIVAL_COLUMNS, *RAW_COLUMNS), TXN_KEY, drop_null_keys, "raw serving")
    return target.add(pick_by_arrival(rows, last=True).select(*RAW_COLUMNS), "raw serving")


def send_totals(silver: DataFrame, target: StoreTable, *, drop_null_keys: bool = False) -> int:
    """Send the latest total of each customer and day; a NULL day fails the load unless such rows may be dropped."""
    rows = _keyed(silver, TOTALS_KEY, drop_null_keys, "totals serving")
    return target.add(latest_silver_per_key(rows).select(*TOTALS_COLUMNS), "totals serving")


def serve_through_connector(
    spark: SparkSession,
    data_dir: str,
    transactions: StoreTable | None = None,
    totals: StoreTable | None = None,
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Send raw transactions and daily totals to a keyed store and return the transactions read back from it.

    Without targets, new Parquet tables in the shared folder stand in for the store.
    """
    root = scratch_path(spark, "store")
    transactions = transactions or StoreTable("parquet", {"path": f"{root}/customer_transactions"})
    totals = totals or StoreTable("parquet", {"path": f"{root}/daily_customer_totals"})
    send_transactions(read_table(spark, table_path(data_dir, "txn_bronze")), transactions, drop_null_keys=drop_null_keys)
    send_totals(read_table(spark, table_path(data_dir, "silver_totals")), totals, drop_null_keys=drop_null_keys)
    return transactions.read(spark).select(*RAW_COLUMNS)


# SQL cross-check (DuckDB): an empty store after the raw load.
SENT_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, amount, transaction_date, merchant FROM txn_bronze WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, source_file DESC, row_idx DESC) = 1
"""
