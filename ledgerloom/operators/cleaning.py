"""Cleaning raw rows into the input of the daily totals.

Order matters and is kept: deduplicate first, then filter.  A transaction
whose surviving copy is invalid is dropped even if a later copy is valid.

Validity: amount strictly above zero (NULL fails; NaN passes, as ``NaN > 0``
is true in Spark) and customer present (any text, even a single space).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import day_sql, parse_mixed_date
from ledgerloom.operators.arrival import pick_by_arrival
from ledgerloom.operators.copies import count_copies, expand_copies
from ledgerloom.schemas import ARRIVAL_COLUMNS, BRONZE_COLUMNS


def positive_amount(amount: str = "amount") -> Column:
    """Amount strictly above zero; NULL is not, NaN is."""
    return F.coalesce(F.col(amount) > 0, F.lit(False))


def customer_present(customer: str = "customer_id") -> Column:
    return F.col(customer).isNotNull()


def is_valid(amount: str = "amount", customer: str = "customer_id") -> Column:
    """The cleaning filter: a positive amount and a present customer."""
    return positive_amount(amount) & customer_present(customer)


ALL_VALUES = ("customer_id", "amount", "transaction_date", "merchant")


def surviving_rows(bronze: DataFrame, *, last: bool = False, values=ALL_VALUES) -> DataFrame:
    """The copy of each ID that survives deduplication, before any filter.

    Only ``values`` travel through the shuffle: fields packed into the
    aggregate's struct cannot be pruned by the optimizer, so callers name
    the columns they use.
    """
    cols = ["transaction_id", *ARRIVAL_COLUMNS, *values]
    return pick_by_arrival(bronze.select(*cols), last=last)


def clean_transactions(bronze: DataFrame, *, last: bool = False, values=ALL_VALUES) -> DataFrame:
    """Dedup by first (or last) arrival, keep valid rows, parse the day; other columns unchanged."""
    values = list(values)
    for needed in ("customer_id", "amount"):
        if needed not in values:
            values.append(needed)
    out = [
        parse_mixed_date("transaction_date").alias("transaction_date") if c == "transaction_date" else F.col(c)
        for c in ["transaction_id", *ALL_VALUES]
        if c == "transaction_id" or c in values
    ]
    return surviving_rows(bronze, last=last, values=values).where(is_valid()).select(*out)


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, copies included, with the reason.

    ``duplicate`` for rows that are not the surviving copy of their ID (of
    identical copies of the survivor, one survives); otherwise ``bad_amount``
    for a NULL, zero or negative amount; otherwise ``no_customer``.
    Cleaned and rejected rows add up to the input.
    """
    distinct = count_copies(bronze.select(*BRONZE_COLUMNS))
    firsts = distinct.groupBy("transaction_id").agg(F.min(F.struct(*ARRIVAL_COLUMNS)).alias("_first"))
    joined = distinct.join(firsts, distinct["transaction_id"].eqNullSafe(firsts["transaction_id"])).select(
        distinct["*"], "_first"
    )
    survives = (F.struct(*ARRIVAL_COLUMNS) == F.col("_first")).cast("long")
    fault = F.when(~positive_amount(), F.lit("bad_amount")).when(~is_valid(), F.lit("no_customer"))
    # Each distinct row says itself how many of its copies go for which reason, so the join is planned once.
    dropped = F.array(
        F.struct(F.lit("duplicate").alias("reason"), (F.col("n_copies") - survives).alias("n")),
        F.struct(fault.alias("reason"), F.when(fault.isNotNull(), survives).otherwise(0).alias("n")),
    )
    counted = joined.select(*BRONZE_COLUMNS, F.explode(dropped).alias("_out")).select(*BRONZE_COLUMNS, "_out.*")
    return expand_copies(counted, "n").select(*BRONZE_COLUMNS, "reason")


# SQL cross-checks (DuckDB, over a view named txn_bronze).
_DAY = day_sql("transaction_date")
# The first-arriving copy of every ID (NULL IDs one group).
FIRST_COPY_CTE = """kept AS (
  SELECT * FROM txn_bronze
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, row_idx) = 1
)"""

# Deduplicated, valid rows with the parsed day.
CLEAN_TRANSACTIONS_SQL = f"""
WITH {FIRST_COPY_CTE}
SELECT transaction_id, customer_id, amount, {_DAY} AS transaction_date, merchant
FROM kept WHERE amount > 0 AND customer_id IS NOT NULL
"""

# Every dropped raw row with its reason.
REJECTED_ROWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, row_idx) AS rn
  FROM txn_bronze
)
SELECT source_file, row_idx, transaction_id, customer_id, amount, transaction_date, merchant,
  CASE WHEN rn > 1 THEN 'duplicate'
       WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
       ELSE 'no_customer' END AS reason
FROM r
WHERE rn > 1 OR NOT coalesce(amount > 0 AND customer_id IS NOT NULL, false)
"""
