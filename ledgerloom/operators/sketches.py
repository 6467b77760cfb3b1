"""Approximate statistics and sampling, cheap at scale.

All of these are mergeable aggregates (HyperLogLog++, quantile summaries)
or per-row decisions, so they run in one pass with partial aggregation and
never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.operators.copies import count_copies, expand_copies
from ledgerloom.operators.faults import uniform_draw
from ledgerloom.session import durable

# Hashes of repeated rows are sent to every task up to this number and joined by a shuffle beyond.
BROADCAST_HASHES = 4_000_000
# Rows with more copies are counted without looking for a drawn copy first.
MANY_COPIES = 100


def approx_distinct_customers_per_day(bronze: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct paying customers per (non-NULL) day."""
    clean = clean_transactions(bronze, values=("customer_id", "amount", "transaction_date")).where(
        F.col("transaction_date").isNotNull()
    )
    return clean.groupBy("transaction_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean numeric amounts per merchant text."""
    clean = clean_transactions(bronze, values=("customer_id", "amount", "merchant")).where(~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "merchant", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_customers(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all raw rows, with their row counts.

    Counting per customer is an aggregation with a partial step, so even the
    hottest customer is counted per map task before the shuffle; the result
    has at most ``1 / share`` rows.
    """
    total = bronze.count()
    counts = bronze.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "customer_id", F.col("_n").cast("double").alias("approx_rows")
    )


def sample_rows(bronze: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each raw row (each identical copy separately) with probability ``fraction``.

    The decision for the j-th copy of a row is a hash of (seed, source_file,
    row_idx, j), so the same seed gives the same rows on any partitioning.
    Only rows that have a drawn copy are grouped and counted as a whole: a
    count by hash tells beforehand how many copies a row has at most.
    """
    drawn = lambda copy: uniform_draw(seed, F.col("source_file"), F.col("row_idx"), copy) < fraction
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in bronze.columns])
    repeated = bronze.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_most")).where("_most > 1")
    repeated = durable(repeated, "repeated-rows")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    may_have = F.when(F.col("_most").isNull(), drawn(F.lit(1).cast("long"))).otherwise(
        (F.col("_most") > MANY_COPIES) | F.exists(F.sequence(F.lit(1).cast("long"), F.least("_most", F.lit(MANY_COPIES))), drawn))
    candidates = bronze.join(repeated, row_hash == repeated["_hash"], "left").where(may_have).select(*bronze.columns)
    expanded = expand_copies(count_copies(candidates), "n_copies", index="_copy")
    return expanded.where(drawn(F.col("_copy"))).select(*bronze.columns)
