"""Per-customer daily totals and the reports built on the same clean rows.

The flagship plan is two shuffles: one by transaction_id to pick each ID's
first copy, one by (customer, day) to sum.  Both are aggregations with a
partial step before the exchange, so a hot customer (one customer may hold a
large share of all rows) is summed per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_money
from ledgerloom.functions.dates import day_sql, parse_mixed_date
from ledgerloom.operators.cleaning import FIRST_COPY_CTE, clean_transactions, is_valid



# The columns the day-level reports use; merchant is not carried through the dedup.
DAY_VALUES = ("customer_id", "amount", "transaction_date")


def sum_daily(clean: DataFrame) -> DataFrame:
    """Sum clean amounts per (customer, day), rounded half-up to cents; a NULL day is a group."""
    return clean.groupBy("customer_id", "transaction_date").agg(round_money(F.sum("amount")).alias("daily_total"))


def daily_totals(bronze: DataFrame, *, last: bool = False) -> DataFrame:
    """Dedup by arrival, drop invalid rows, parse the day and sum per customer and day."""
    return sum_daily(clean_transactions(bronze, last=last, values=DAY_VALUES))


def daily_totals_between(bronze: DataFrame, start: str, end: str) -> DataFrame:
    """Daily totals for the days in [start, end] only, deduplicating just the IDs that can reach them.

    A total in the range comes from surviving copies dated in the range, so
    only IDs with some row dated in the range (the NULL-ID group included)
    need deduplicating; all of their rows are kept so the survivor is the
    same as over the whole table.
    """
    day = parse_mixed_date("transaction_date")
    in_range = F.coalesce(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))), F.lit(False))
    ids = bronze.where(in_range).select("transaction_id").distinct()
    rows = bronze.join(ids, bronze["transaction_id"].eqNullSafe(ids["transaction_id"]), "left_semi")
    totals = daily_totals(rows)
    return totals.where(F.col("transaction_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def daily_overview(bronze: DataFrame) -> DataFrame:
    """Per day: distinct paying customers, clean transactions and their total."""
    clean = clean_transactions(bronze, values=DAY_VALUES)
    # Distinct customers per day without a distinct-aggregate expansion of the
    # whole input: pre-aggregate to (day, customer) first, then count.
    per_customer = clean.groupBy("transaction_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")
    )
    return per_customer.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("_n").alias("n_transactions"),
        round_money(F.sum("_s")).alias("total_amount"),
    )


def top_customers_per_day(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest totals of each day; NULL days and NaN totals are left out.

    ``row_number() <= k`` plans a partial per-partition group limit before
    the shuffle, so at most ``k`` rows per day leave each map task.
    """
    ranked = totals.where(F.col("transaction_date").isNotNull() & ~F.isnan("daily_total"))
    w = Window.partitionBy("transaction_date").orderBy(F.desc("daily_total"), F.asc("customer_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("transaction_date", "rank", "customer_id", "daily_total")
    )


def nan_poisoned_totals(bronze: DataFrame) -> DataFrame:
    """(customer, day) groups whose total is NaN because a NaN amount passed the filter."""
    clean = clean_transactions(bronze, values=DAY_VALUES)
    is_nan = F.isnan("amount")
    return (
        clean.groupBy("customer_id", "transaction_date")
        .agg(
            F.count_if(is_nan).alias("nan_rows"),
            F.count_if(~is_nan).alias("other_rows"),
            round_money(F.sum(F.when(~is_nan, F.col("amount")))).alias("clean_total"),
        )
        .where(F.col("nan_rows") > 0)
    )


def survivor_sensitivity(bronze: DataFrame) -> DataFrame:
    """Totals that differ when the last copy of a repeated ID survives instead of the first.

    Both survivors come out of one aggregation by ID (``min`` and ``max`` of
    the arrival-ordered struct), and both totals out of one aggregation by
    (customer, day), so the comparison costs the same two shuffles as one
    run of the totals instead of four plus a join.
    """
    order = ["landed_at", "source_file", "row_idx"]
    values = ["customer_id", "amount", "transaction_date"]
    packed = F.struct(*order, *values)
    ends = bronze.select("transaction_id", *order, *values).groupBy("transaction_id").agg(
        F.min(packed).alias("_first"), F.max(packed).alias("_last")
    )
    both = ends.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("_is_first"), *[F.col(f"_first.{c}").alias(c) for c in values]),
                F.struct(F.lit(False).alias("_is_first"), *[F.col(f"_last.{c}").alias(c) for c in values]),
            )
        ).alias("_r")
    ).select("_r.*")
    clean = both.where(is_valid()).withColumn("transaction_date", parse_mixed_date("transaction_date"))
    totals = clean.groupBy("customer_id", "transaction_date").agg(
        F.count_if(F.col("_is_first")).alias("_n_first"),
        F.count_if(~F.col("_is_first")).alias("_n_last"),
        round_money(F.sum(F.when(F.col("_is_first"), F.col("amount")))).alias("first_total"),
        round_money(F.sum(F.when(~F.col("_is_first"), F.col("amount")))).alias("last_total"),
    )
    return totals.where(
        (F.col("_n_first") == 0) | (F.col("_n_last") == 0) | ~F.col("first_total").eqNullSafe(F.col("last_total"))
    ).select("customer_id", "transaction_date", "first_total", "last_total")


# SQL cross-checks (DuckDB, over a view named txn_bronze).
_DAY = day_sql("transaction_date")
CLEAN_CTE = f"""{FIRST_COPY_CTE}, clean AS (
  SELECT transaction_id, customer_id, amount, {_DAY} AS transaction_date, merchant
  FROM kept WHERE amount > 0 AND customer_id IS NOT NULL
)"""

# The flagship: first copy per ID survives, invalid rows go, amounts summed per customer and day.
DAILY_TOTALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT customer_id, transaction_date, round(sum(amount), 2) AS daily_total
FROM clean GROUP BY 1, 2
"""

# Customers, transactions and total per day.
DAILY_OVERVIEW_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_date, count(DISTINCT customer_id) AS n_customers, count(*) AS n_transactions,
  round(sum(amount), 2) AS total_amount
FROM clean GROUP BY 1
"""

# Top three totals per day.
TOP_CUSTOMERS_SQL = f"""
WITH {CLEAN_CTE}, totals AS (
  SELECT customer_id, transaction_date, round(sum(amount), 2) AS daily_total FROM clean GROUP BY 1, 2
)
SELECT transaction_date, rank, customer_id, daily_total FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY daily_total DESC, customer_id) AS rank
  FROM totals WHERE transaction_date IS NOT NULL AND NOT isnan(daily_total)
) WHERE rank <= 3
"""

# Totals that differ between first-copy and last-copy survivors.
SURVIVOR_SENSITIVITY_SQL = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, row_idx) AS rn_first,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, source_file DESC, row_idx DESC) AS rn_last
  FROM txn_bronze
), t AS (
  SELECT customer_id, {_DAY} AS transaction_date,
    round(sum(amount) FILTER (WHERE rn_first = 1), 2) AS first_total,
    round(sum(amount) FILTER (WHERE rn_last = 1), 2) AS last_total
  FROM ranked
  WHERE (rn_first = 1 OR rn_last = 1) AND amount > 0 AND customer_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM t WHERE first_total IS DISTINCT FROM last_total
"""

# Serving totals with the days of November 2024 replaced by totals recomputed from bronze.
BACKFILL_RANGE_SQL = f"""
WITH {CLEAN_CTE}, totals AS (
  SELECT customer_id, transaction_date, round(sum(amount), 2) AS daily_total FROM clean GROUP BY 1, 2
)
SELECT customer_id, transaction_date, daily_total FROM served_totals
WHERE NOT coalesce(transaction_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30', false)
UNION ALL
SELECT * FROM totals WHERE transaction_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
"""


def daily_merchant_totals(bronze: DataFrame) -> DataFrame:
    """Per day and merchant text (as stored, NULL its own group): clean transactions and their total."""
    clean = clean_transactions(bronze, values=("customer_id", "amount", "transaction_date", "merchant"))
    return clean.groupBy("transaction_date", "merchant").agg(
        F.count(F.lit(1)).alias("n_transactions"), round_money(F.sum("amount")).alias("total_amount")
    )


# Clean transactions and spend per day and merchant.
DAILY_MERCHANT_TOTALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_date, merchant, count(*) AS n_transactions, round(sum(amount), 2) AS total_amount
FROM clean GROUP BY 1, 2
"""
