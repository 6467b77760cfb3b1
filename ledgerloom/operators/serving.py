"""Keyed serving tables: upserts, lookups, history reads and layout.

An upsert is one aggregation: current rows (priority 0) and incoming rows
(priority 1) are unioned and each key keeps ``max`` of a struct led by the
priority and the incoming order.  That is a single shuffle with a partial
step, so a key sent many times costs one row per map task, and NULL values
in the winning row overwrite stored ones as in a key-value store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_money
from ledgerloom.schemas import ARRIVAL_COLUMNS, TOTALS_KEY, VALUE_COLUMNS


class NullKeyError(ValueError):
    """Raised when rows to be stored have a NULL key and dropping them was not asked for."""


def reject_null_keys(df: DataFrame, keys: Sequence[str], *, drop: bool = False) -> tuple[DataFrame, int]:
    """Rows with a complete key, and how many were dropped; raises if any key is NULL and ``drop`` is false."""
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    n_null = df.where(missing).count()
    if n_null and not drop:
        raise NullKeyError(f"{n_null} rows have a NULL {', '.join(keys)}")
    return df.where(~missing), n_null


def observe_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Observation]:
    """Rows with a complete key, counting the others while the plan runs (no separate scan).

    After the action, ``observation.get["null_keys"]`` holds the number of
    rows left out; a caller that must refuse them raises then, before the
    written table is used anywhere.
    """
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    obs = Observation(f"null-keys-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count_if(missing).alias("null_keys")).where(~missing), obs


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str],
    *,
    few_copies: bool = False,
) -> DataFrame:
    """Stored rows after applying ``incoming`` in ``order``: the last incoming row per key wins outright.

    With ``few_copies``, for keys that ``incoming`` does not repeat much, rows are
    moved before they are compared, which saves sorting them where they are read.
    """
    keys, values, order = list(keys), list(values), list(order)
    types = {c: incoming.schema[c].dataType for c in order}
    cur = current.select(
        *keys, F.struct(F.lit(0).alias("_prio"), *[F.lit(None).cast(types[c]).alias(f"_o{i}") for i, c in enumerate(order)],
                        *values).alias("_r")
    )
    inc = incoming.select(
        *keys, F.struct(F.lit(1).alias("_prio"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                        *values).alias("_r")
    )
    both = cur.unionByName(inc)
    if few_copies:
        both = both.repartition(*keys)
    return both.groupBy(*keys).agg(F.max("_r").alias("_r")).select(
        *keys, *[F.col(f"_r.{v}").alias(v) for v in values]
    )


def upsert_transactions(served: DataFrame, bronze: DataFrame) -> DataFrame:
    """Raw serving table after loading bronze rows (NULL IDs must be removed first)."""
    return upsert(served, bronze, ["transaction_id"], VALUE_COLUMNS, ARRIVAL_COLUMNS)


def latest_silver_per_key(silver: DataFrame) -> DataFrame:
    """Silver compacted to one row per (customer, day): latest written_at, then largest total."""
    best = F.max(F.struct("written_at", "daily_total")).alias("_b")
    return silver.groupBy(*TOTALS_KEY).agg(best).select(
        *TOTALS_KEY, F.col("_b.daily_total").alias("daily_total"), F.col("_b.written_at").alias("written_at")
    )


def upsert_totals(served_totals: DataFrame, silver: DataFrame) -> DataFrame:
    """Serving totals after loading silver rows with a day: the newest silver total replaces the stored one."""
    return upsert(served_totals, silver, TOTALS_KEY, ["daily_total"], ["written_at", "daily_total"])


def upsert_totals_clustered(served_totals: DataFrame, silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """``upsert_totals`` stored in the clustered layout, with a single shuffle.

    Rows are hash-partitioned by customer first, which also satisfies the
    aggregation by (customer, day), so the upsert and the layout share one
    exchange.  A customer's rows are one per day and rerun, so a partition
    holds a bounded number of rows per customer however hot the customer is.
    """
    order = ["written_at", "daily_total"]
    types = {c: silver.schema[c].dataType for c in order}
    cur = served_totals.select(
        *TOTALS_KEY,
        F.struct(F.lit(0).alias("_prio"), *[F.lit(None).cast(types[c]).alias(f"_o{i}") for i, c in enumerate(order)],
                 "daily_total").alias("_r"),
    )
    inc = silver.select(
        *TOTALS_KEY,
        F.struct(F.lit(1).alias("_prio"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                 "daily_total").alias("_r"),
    )
    both = cur.unionByName(inc)
    both = both.repartition(partitions, "customer_id") if partitions else both.repartition("customer_id")
    merged = both.groupBy(*TOTALS_KEY).agg(F.max("_r").alias("_r")).select(
        *TOTALS_KEY, F.col("_r.daily_total").alias("daily_total")
    )
    return merged.sortWithinPartitions("customer_id", F.desc("transaction_date"))


def clustered_layout(totals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each customer's rows in one partition, sorted by customer then newest day first.

    A customer's serving rows are one per day, so a partition holds a bounded
    number of days per customer however many transactions it has.
    """
    parted = totals.repartition(partitions, "customer_id") if partitions else totals.repartition("customer_id")
    return parted.sortWithinPartitions("customer_id", F.desc("transaction_date"))


def lookup_transactions(lookups: DataFrame, served: DataFrame) -> DataFrame:
    """One row per lookup: the exactly matching serving row's values, or NULLs and found = false."""
    # Joined to the requested IDs first: the small side of an inner join can be broadcast, so the
    # serving table is filtered where it is read and only the hits are shuffled.
    wanted = lookups.select(F.col("transaction_id").alias("_hit_id")).where("_hit_id IS NOT NULL").distinct()
    hits = served.join(wanted, served["transaction_id"] == wanted["_hit_id"]).select(
        "_hit_id", *VALUE_COLUMNS, F.lit(True).alias("_found")
    )
    joined = lookups.join(hits, lookups["transaction_id"] == hits["_hit_id"], "left")
    return joined.select(
        "lookup_id",
        lookups["transaction_id"],
        F.coalesce("_found", F.lit(False)).alias("found"),
        *VALUE_COLUMNS,
    )


def customer_history(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Per request: the customer's totals within the optional date range, newest first, at most last_n."""
    t = totals.select("customer_id", "transaction_date", "daily_total")
    joined = requests.join(t, "customer_id").where(
        (F.col("start_date").isNull() | (F.col("transaction_date") >= F.col("start_date")))
        & (F.col("end_date").isNull() | (F.col("transaction_date") <= F.col("end_date")))
    )
    w = Window.partitionBy("request_id").orderBy(F.desc("transaction_date"))
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("last_n").isNull() | (F.col("rank") <= F.col("last_n"))).select(
        "request_id", "rank", "transaction_date", "daily_total"
    )


def latest_days(totals: DataFrame, n: int = 7) -> DataFrame:
    """Each customer's ``n`` most recent daily totals, newest first (a per-customer top-n)."""
    w = Window.partitionBy("customer_id").orderBy(F.desc("transaction_date"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("customer_id", "rank", "transaction_date", "daily_total")
    )


def rolling_spend(totals: DataFrame) -> DataFrame:
    """Per served total, the customer's spend in the 7 and 30 days that end with its day.

    The windows count calendar days, so days without a total are not skipped
    over.  NULL totals add nothing, and a window of nothing else is NULL; a NaN
    makes its windows NaN.
    """
    day = F.unix_date("transaction_date")
    last = lambda days: Window.partitionBy("customer_id").orderBy(day).rangeBetween(1 - days, 0)
    return totals.select(
        *TOTALS_KEY,
        "daily_total",
        round_money(F.sum("daily_total").over(last(7))).alias("spend_7d"),
        round_money(F.sum("daily_total").over(last(30))).alias("spend_30d"),
        F.count("daily_total").over(last(30)).alias("active_days_30d"),
    )


def customer_spend_summary(totals: DataFrame) -> DataFrame:
    """Per customer: days served, total spend, days with a NULL total, first and last day."""
    return totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.round(F.sum("daily_total"), 2).alias("total_spend"),
        F.count_if(F.col("daily_total").isNull()).alias("null_days"),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
    )


def totals_upsert_changes(served_totals: DataFrame, silver: DataFrame) -> DataFrame:
    """For each incoming silver key: stored and new totals and whether it is an insert, update or the same."""
    incoming = latest_silver_per_key(silver.where(F.col("transaction_date").isNotNull()))
    stored = served_totals.select(*TOTALS_KEY, F.col("daily_total").alias("old_total"), F.lit(True).alias("_present"))
    joined = incoming.join(stored, TOTALS_KEY, "left")
    change = (
        F.when(F.col("_present").isNull(), F.lit("insert"))
        .when(F.col("old_total").eqNullSafe(F.col("daily_total")), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*TOTALS_KEY, "old_total", F.col("daily_total").alias("new_total"), change.alias("change"))


def txn_upsert_changes(served: DataFrame, bronze: DataFrame) -> DataFrame:
    """For each raw ID: whether loading bronze would insert, overwrite or leave its serving row, and its copies."""
    incoming = (
        bronze.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*ARRIVAL_COLUMNS, *VALUE_COLUMNS)).alias("_last"), F.count(F.lit(1)).alias("n_copies"))
    )
    stored = served.select("transaction_id", F.struct(*VALUE_COLUMNS).alias("_stored"))
    joined = incoming.join(stored, "transaction_id", "left")
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(f"_last.{c}").eqNullSafe(F.col(f"_stored.{c}"))
    change = F.when(F.col("_stored").isNull(), F.lit("insert")).when(same, F.lit("same")).otherwise(F.lit("update"))
    return joined.select("transaction_id", change.alias("change"), "n_copies")


def replay_loads(served: DataFrame, bronze: DataFrame) -> DataFrame:
    """Serving table after applying each raw file as a load in landing order, with each value's origin.

    Loads ordered by (landed_at, source_file) and rows by row_idx leave each
    ID with its last-arriving row, so the replay is the same single
    aggregation as an upsert, also counting the writes per ID.
    """
    keyed = bronze.where(F.col("transaction_id").isNotNull())
    order = ARRIVAL_COLUMNS
    types = {c: bronze.schema[c].dataType for c in order}
    cur = served.select(
        "transaction_id",
        F.struct(F.lit(0).alias("_prio"), *[F.lit(None).cast(types[c]).alias(f"_o{i}") for i, c in enumerate(order)],
                 *VALUE_COLUMNS).alias("_r"),
    )
    inc = keyed.select(
        "transaction_id",
        F.struct(F.lit(1).alias("_prio"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                 *VALUE_COLUMNS).alias("_r"),
    )
    agg = cur.unionByName(inc).groupBy("transaction_id").agg(
        F.max("_r").alias("_r"), F.count_if(F.col("_r._prio") == 1).alias("writes")
    )
    return agg.select(
        "transaction_id",
        *[F.col(f"_r.{v}").alias(v) for v in VALUE_COLUMNS],
        F.when(F.col("_r._prio") == 1, F.col("_r._o1")).alias("last_file"),
        "writes",
    )


def backfill_range(served_totals: DataFrame, recomputed: DataFrame, start: str, end: str) -> DataFrame:
    """Serving totals with exactly the dates in [start, end] replaced by the recomputed totals."""
    in_range = F.col("transaction_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    kept = served_totals.where(~F.coalesce(in_range, F.lit(False))).select(*TOTALS_KEY, "daily_total")
    fresh = recomputed.where(F.coalesce(in_range, F.lit(False))).select(*TOTALS_KEY, "daily_total")
    return kept.unionByName(fresh)


# SQL cross-checks (DuckDB, over views named after the tables).
_LAST_COPY = """QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, source_file DESC, row_idx DESC) = 1"""
_LATEST_SILVER = """QUALIFY row_number() OVER (
  PARTITION BY customer_id, transaction_date ORDER BY written_at DESC, daily_total DESC NULLS LAST) = 1"""

# Raw serving table after loading bronze (NULL IDs dropped).
UPSERT_TRANSACTIONS_SQL = f"""
WITH inc AS (
  SELECT transaction_id, customer_id, amount, transaction_date, merchant FROM txn_bronze
  WHERE transaction_id IS NOT NULL {_LAST_COPY}
)
SELECT * FROM inc
UNION ALL
SELECT transaction_id, customer_id, amount, transaction_date, merchant FROM served_txns s
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.transaction_id = s.transaction_id)
"""

# Serving totals after loading silver (NULL days dropped).
UPSERT_TOTALS_SQL = f"""
WITH inc AS (
  SELECT customer_id, transaction_date, daily_total FROM silver_totals
  WHERE transaction_date IS NOT NULL {_LATEST_SILVER}
)
SELECT * FROM inc
UNION ALL
SELECT customer_id, transaction_date, daily_total FROM served_totals s
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.customer_id = s.customer_id AND inc.transaction_date = s.transaction_date)
"""

# Served totals as stored.
SERVED_TOTALS_SQL = "SELECT customer_id, transaction_date, daily_total FROM served_totals"

# Lookups by exact ID.
LOOKUP_SQL = """
SELECT l.lookup_id, l.transaction_id, s.transaction_id IS NOT NULL AS found,
  s.customer_id, s.amount, s.transaction_date, s.merchant
FROM txn_lookups l LEFT JOIN served_txns s ON l.transaction_id = s.transaction_id
"""

# Requested customers' totals, newest first, within range and count.
CUSTOMER_HISTORY_SQL = """
SELECT request_id, rank, transaction_date, daily_total FROM (
  SELECT r.request_id, r.last_n, t.transaction_date, t.daily_total,
    row_number() OVER (PARTITION BY r.request_id ORDER BY t.transaction_date DESC) AS rank
  FROM history_requests r JOIN served_totals t ON t.customer_id = r.customer_id
  WHERE (r.start_date IS NULL OR t.transaction_date >= r.start_date)
    AND (r.end_date IS NULL OR t.transaction_date <= r.end_date)
) WHERE last_n IS NULL OR rank <= last_n
"""

# Seven newest days per customer.
LATEST_DAYS_SQL = """
SELECT customer_id, rank, transaction_date, daily_total FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC) AS rank FROM served_totals
) WHERE rank <= 7
"""

# Spend over the last 7 and 30 calendar days.
ROLLING_SPEND_SQL = """
SELECT customer_id, transaction_date, daily_total, round(sum(daily_total) OVER week, 2) AS spend_7d,
  round(sum(daily_total) OVER month, 2) AS spend_30d, count(daily_total) OVER month AS active_days_30d
FROM served_totals
WINDOW week AS (PARTITION BY customer_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
  month AS (PARTITION BY customer_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

# Per-customer summary of served totals.
SPEND_SUMMARY_SQL = """
SELECT customer_id, count(*) AS n_days, round(sum(daily_total), 2) AS total_spend,
  count(*) FILTER (WHERE daily_total IS NULL) AS null_days,
  min(transaction_date) AS first_day, max(transaction_date) AS last_day
FROM served_totals GROUP BY 1
"""

# What a silver load would do to each key.
TOTALS_CHANGES_SQL = f"""
WITH inc AS (
  SELECT customer_id, transaction_date, daily_total FROM silver_totals
  WHERE transaction_date IS NOT NULL {_LATEST_SILVER}
)
SELECT i.customer_id, i.transaction_date, s.daily_total AS old_total, i.daily_total AS new_total,
  CASE WHEN s.customer_id IS NULL THEN 'insert'
       WHEN s.daily_total IS NOT DISTINCT FROM i.daily_total THEN 'same' ELSE 'update' END AS change
FROM inc i LEFT JOIN served_totals s
  ON s.customer_id = i.customer_id AND s.transaction_date = i.transaction_date
"""

# What a raw load would do to each ID.
TXN_CHANGES_SQL = f"""
WITH inc AS (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_copies FROM txn_bronze
  WHERE transaction_id IS NOT NULL {_LAST_COPY}
)
SELECT i.transaction_id,
  CASE WHEN s.transaction_id IS NULL THEN 'insert'
       WHEN i.customer_id IS NOT DISTINCT FROM s.customer_id AND i.amount IS NOT DISTINCT FROM s.amount
        AND i.transaction_date IS NOT DISTINCT FROM s.transaction_date AND i.merchant IS NOT DISTINCT FROM s.merchant
       THEN 'same' ELSE 'update' END AS change,
  i.n_copies
FROM inc i LEFT JOIN served_txns s ON i.transaction_id = s.transaction_id
"""

# Replay of every file as a load, with the last writer and write count.
REPLAY_LOADS_SQL = f"""
WITH inc AS (
  SELECT transaction_id, customer_id, amount, transaction_date, merchant, source_file AS last_file,
    count(*) OVER (PARTITION BY transaction_id) AS writes
  FROM txn_bronze WHERE transaction_id IS NOT NULL {_LAST_COPY}
)
SELECT * FROM inc
UNION ALL
SELECT transaction_id, customer_id, amount, transaction_date, merchant, NULL, 0 FROM served_txns s
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.transaction_id = s.transaction_id)
"""
