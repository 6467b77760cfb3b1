"""What became of single transactions between raw file and daily total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import day_sql, parse_mixed_date
from ledgerloom.operators.cleaning import customer_present, positive_amount
from ledgerloom.operators.totals import DAILY_TOTALS_SQL, daily_totals
from ledgerloom.schemas import ARRIVAL_COLUMNS


def trace_transactions(lookups: DataFrame, bronze: DataFrame, served: DataFrame) -> DataFrame:
    """One row per lookup: the copy of the ID that was kept, why it counts or not, and the total it is part of.

    ``outcome`` is ``not_landed``, ``bad_amount``, ``no_customer`` or
    ``counted``.  IDs match exactly, and a NULL matches nothing.
    """
    wanted = lookups.select("transaction_id").where("transaction_id is not null").distinct()
    kept = bronze.join(wanted, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ARRIVAL_COLUMNS, "customer_id", "amount", "transaction_date")).alias("kept"))
    found = kept.select("transaction_id", "copies", "kept.source_file", "kept.customer_id", "kept.amount",
                        parse_mixed_date("kept.transaction_date").alias("day"))
    stored = served.join(wanted, "transaction_id", "left_semi").select("transaction_id", F.lit(True).alias("is_served"))
    outcome = (F.when(F.col("copies").isNull(), "not_landed").when(~positive_amount(), "bad_amount")
               .when(~customer_present(), "no_customer").otherwise("counted"))
    traced = lookups.select("lookup_id", "transaction_id").join(found, "transaction_id", "left").join(
        stored, "transaction_id", "left").withColumn("outcome", outcome)
    totals = daily_totals(bronze).select(F.col("customer_id").alias("payer"), F.col("transaction_date").alias("paid_on"), "daily_total")
    same = (F.col("outcome") == "counted") & (F.col("customer_id") == F.col("payer")) & F.col("day").eqNullSafe(F.col("paid_on"))
    return traced.join(totals, same, "left").select(
        "lookup_id", "transaction_id", "outcome", F.coalesce("copies", F.lit(0)).alias("copies"), "source_file", "customer_id", "amount",
        F.when(F.col("outcome") == "counted", F.col("day")).alias("transaction_date"), "daily_total",
        F.coalesce("is_served", F.lit(False)).alias("served"))


# SQL cross-check (DuckDB).
TRACED_SQL = f"""
WITH totals AS ({DAILY_TOTALS_SQL}), copies AS (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM txn_bronze WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, row_idx) = 1
), traced AS (
  SELECT l.lookup_id, l.transaction_id, coalesce(c.copies, 0) AS copies, c.source_file, c.customer_id, c.amount,
    CASE WHEN c.copies IS NULL THEN 'not_landed' WHEN c.amount IS NULL OR c.amount <= 0 THEN 'bad_amount'
         WHEN c.customer_id IS NULL THEN 'no_customer' ELSE 'counted' END AS outcome, {day_sql("c.transaction_date")} AS day
  FROM txn_lookups l LEFT JOIN copies c USING (transaction_id)
)
SELECT lookup_id, t.transaction_id, outcome, copies, source_file, t.customer_id, t.amount,
  CASE WHEN outcome = 'counted' THEN day END AS transaction_date, d.daily_total,
  EXISTS (SELECT 1 FROM served_txns s WHERE s.transaction_id = t.transaction_id) AS served
FROM traced t LEFT JOIN totals d
  ON outcome = 'counted' AND d.customer_id = t.customer_id AND d.transaction_date IS NOT DISTINCT FROM t.day
"""
