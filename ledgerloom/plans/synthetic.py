"""Jobs that make test input: clean generated batches, and clean rows dirtied as landing batches are.

The fault rules turn the events table into reproducible dirty input: each rule
on its own, keyed by event_id, and all rules stacked into a raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import faults, generator
from ledgerloom.sources.tables import read_table, table_path


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "events"))


def generate_transactions(spark: SparkSession, data_dir: str, seed: int = 0, pool: int = generator.POOL_SIZE) -> DataFrame:
    """Clean transactions in batches of the names and sizes that the raw table has."""
    bronze = read_table(spark, table_path(data_dir, "txn_bronze"))
    return generator.generate_like(bronze, seed=seed, pool_size=pool)


def inject_duplicate_ids(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Every 50th row of a batch reuses the previous row's transaction ID."""
    ev = _events(spark, data_dir)
    return ev.select("event_id", faults.duplicate_ids(ev, every).alias("transaction_id"))


def inject_negative_amounts(spark: SparkSession, data_dir: str, every: int = 75) -> DataFrame:
    """Every 75th row of a batch has its amount negated."""
    return _events(spark, data_dir).select("event_id", faults.negative_amounts(every).cast("double").alias("amount"))


def inject_null_customers(spark: SparkSession, data_dir: str, every: int = 30) -> DataFrame:
    """Every 30th row of a batch loses its customer."""
    return _events(spark, data_dir).select("event_id", faults.null_customers(every).alias("customer_id"))


def inject_invalid_merchants(spark: SparkSession, data_dir: str, every: int = 40) -> DataFrame:
    """Every 40th row of a batch gets the corrupt merchant sentinel (the documented periodic rule)."""
    return _events(spark, data_dir).select("event_id", faults.periodic_invalid_merchants(every).alias("merchant"))


def inject_invalid_merchants_pool(spark: SparkSession, data_dir: str, every: int = 40, seed: int = 42) -> DataFrame:
    """The generator's rule: the merchant pool gains a sentinel every 40 rows, so corruption grows."""
    return _events(spark, data_dir).select("event_id", faults.pooled_invalid_merchants(every, seed).alias("merchant"))


def inject_mixed_timestamps(spark: SparkSession, data_dir: str, every: int = 60) -> DataFrame:
    """Event times as text, every 60th row of a batch in the day-first slash format."""
    return _events(spark, data_dir).select("event_id", faults.mixed_timestamps(every).alias("transaction_date"))


def inject_outlier_amounts(spark: SparkSession, data_dir: str, every: int = 90, factor: int = 1000) -> DataFrame:
    """Every 90th row of a batch has its amount multiplied by 1000."""
    return _events(spark, data_dir).select(
        "event_id", faults.outlier_amounts(every, factor).cast("double").alias("amount")
    )


def dirty_bronze_from_events(spark: SparkSession, data_dir: str, null_every: int = 31) -> DataFrame:
    """A dirty raw transaction table from events with every fault rule stacked."""
    return faults.dirty_bronze(_events(spark, data_dir), null_every=null_every)
