"""Dirtying a clean event table the way landing batches are dirtied.

Events are grouped into batches of 400 by event_id; ``i`` is a row's index
within its batch.  Each rule depends only on ``i`` (and, for the random
merchant pool, on a hash of the seed and the event), so the result is the
same whatever the partitioning, and the rules stack on one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ids import base_event_id
from ledgerloom.schemas import INVALID_MERCHANT

BATCH_ROWS = 400
KNOWN_MERCHANT_COUNT = 5


def batch_index(event_id: str = "event_id", batch_rows: int = BATCH_ROWS) -> Column:
    """Row index within the event's batch."""
    return F.pmod(F.col(event_id), F.lit(batch_rows))


def _hit(every: int, *, skip_first: bool = False, index: Column | None = None) -> Column:
    i = batch_index() if index is None else index
    hit = F.pmod(i, F.lit(every)) == 0
    return hit & (i > 0) if skip_first else hit


def duplicate_ids(events: DataFrame, every: int = 50) -> Column:
    """Every ``every``-th row of a batch (not the first) reuses the previous event's ID."""
    source = F.when(_hit(every, skip_first=True), F.col("event_id") - 1).otherwise(F.col("event_id"))
    return base_event_id(source)


def cents(value: str = "value") -> Column:
    """The value rounded half away from zero to two decimals, kept exact as a decimal."""
    return F.col(value).cast("decimal(18,2)")


def negative_amounts(every: int = 75, amount: Column | None = None, index: Column | None = None) -> Column:
    amount = cents() if amount is None else amount
    return F.when(_hit(every, index=index), -amount).otherwise(amount)


def outlier_amounts(
    every: int = 90, factor: int = 1000, amount: Column | None = None, index: Column | None = None
) -> Column:
    amount = cents() if amount is None else amount
    return F.when(_hit(every, index=index), amount * F.lit(factor)).otherwise(amount)


def null_customers(every: int = 30, customer: Column | None = None, index: Column | None = None) -> Column:
    if customer is None:
        customer = F.concat(F.lit("C"), (F.lit(10000) + F.col("user_id")).cast("string"))
    return F.when(~_hit(every, index=index), customer)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def iso_time_text(ts: str = "ts") -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss'Z'`` from the wall-clock fields of ``ts`` (no zone shift, seconds truncated)."""
    t = F.col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), _two(F.month(t)), F.lit("-"), _two(F.dayofmonth(t)),
        F.lit("T"), _two(F.hour(t)), F.lit(":"), _two(F.minute(t)), F.lit(":"), _two(F.second(t)), F.lit("Z"),
    )


def slash_time_text(ts: str = "ts") -> Column:
    """``dd/MM/yyyy HH:mm`` from the wall-clock fields of ``ts``."""
    t = F.col(ts)
    return F.concat(
        _two(F.dayofmonth(t)), F.lit("/"), _two(F.month(t)), F.lit("/"), F.lpad(F.year(t).cast("string"), 4, "0"),
        F.lit(" "), _two(F.hour(t)), F.lit(":"), _two(F.minute(t)),
    )


def mixed_timestamps(every: int = 60, ts: str = "ts", index: Column | None = None) -> Column:
    return F.when(_hit(every, index=index), slash_time_text(ts)).otherwise(iso_time_text(ts))


def periodic_invalid_merchants(every: int = 40) -> Column:
    """The sentinel on every ``every``-th row of a batch, else the upper-cased event type."""
    return F.when(_hit(every), F.lit(INVALID_MERCHANT)).otherwise(F.upper("event_type"))


def uniform_draw(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) fixed by the seed and the given columns (not by partitioning)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.abs(h % F.lit(1 << 52)).cast("double") / float(1 << 52)


def pooled_invalid_merchants(
    every: int = 40,
    seed: int = 42,
    *,
    index: Column | None = None,
    row_key: Column | None = None,
    merchant: Column | None = None,
) -> Column:
    """The generator's behaviour: the draw pool gains one sentinel every ``every`` rows of a batch.

    With ``k = i div every + 1`` sentinels among ``5 + k`` entries, a row
    gets the sentinel with probability ``k / (5 + k)``.
    """
    i = batch_index() if index is None else index
    k = F.floor(i / every) + 1
    p = k / (k + KNOWN_MERCHANT_COUNT)
    key = F.col("event_id") if row_key is None else row_key
    other = F.upper("event_type") if merchant is None else merchant
    return F.when(uniform_draw(seed, key) < p, F.lit(INVALID_MERCHANT)).otherwise(other)


def dirty_bronze(events: DataFrame, *, null_every: int = 31) -> DataFrame:
    """A dirty raw transaction table from events, every fault rule stacked.

    ``null_every`` defaults to 31 so that slash dates and outliers (periods
    60 and 90) are not all masked by NULL customers; 30 gives the masked
    variant the generator produces.
    """
    amount = outlier_amounts(amount=negative_amounts())
    return events.select(
        F.floor(F.col("event_id") / BATCH_ROWS).cast("long").alias("batch_id"),
        batch_index().cast("long").alias("row_idx"),
        duplicate_ids(events).alias("transaction_id"),
        null_customers(null_every).alias("customer_id"),
        amount.cast("double").alias("amount"),
        mixed_timestamps().alias("transaction_date"),
        periodic_invalid_merchants().alias("merchant"),
    )


# The dirty table as SQL over a view named events (unmasked NULL period 31).
DIRTY_BRONZE_SQL = r"""
SELECT event_id // 400 AS batch_id, i AS row_idx,
  '2024' || lpad((event_id - (i % 50 = 0 AND i > 0)::INT)::VARCHAR, 19, '0') AS transaction_id,
  CASE WHEN i % 31 <> 0 THEN 'C' || (10000 + user_id) END AS customer_id,
  (value::DECIMAL(18,2) * CASE WHEN i % 75 = 0 THEN -1 ELSE 1 END
                        * CASE WHEN i % 90 = 0 THEN 1000 ELSE 1 END)::DOUBLE AS amount,
  CASE WHEN i % 60 = 0 THEN strftime(ts, '%d/%m/%Y %H:%M')
       ELSE strftime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS transaction_date,
  CASE WHEN i % 40 = 0 THEN '???INVALID###' ELSE upper(event_type) END AS merchant
FROM (SELECT *, event_id % 400 AS i FROM events)
"""

# Single rules as SQL over a view named events.
DUPLICATE_IDS_SQL = """
SELECT event_id, '2024' || lpad((event_id - (event_id % 400 % 50 = 0 AND event_id % 400 > 0)::INT)::VARCHAR, 19, '0')
  AS transaction_id FROM events
"""
NEGATIVE_AMOUNTS_SQL = """
SELECT event_id, (value::DECIMAL(18,2) * CASE WHEN event_id % 400 % 75 = 0 THEN -1 ELSE 1 END)::DOUBLE AS amount
FROM events
"""
OUTLIER_AMOUNTS_SQL = """
SELECT event_id, (value::DECIMAL(18,2) * CASE WHEN event_id % 400 % 90 = 0 THEN 1000 ELSE 1 END)::DOUBLE AS amount
FROM events
"""
NULL_CUSTOMERS_SQL = """
SELECT event_id, CASE WHEN event_id % 400 % 30 <> 0 THEN 'C' || (10000 + user_id) END AS customer_id FROM events
"""
PERIODIC_MERCHANTS_SQL = """
SELECT event_id, CASE WHEN event_id % 400 % 40 = 0 THEN '???INVALID###' ELSE upper(event_type) END AS merchant
FROM events
"""
MIXED_TIMESTAMPS_SQL = """
SELECT event_id, CASE WHEN event_id % 400 % 60 = 0 THEN strftime(ts, '%d/%m/%Y %H:%M')
                      ELSE strftime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS transaction_date
FROM events
"""
