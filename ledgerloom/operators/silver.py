"""Maintenance of the append-only silver table of daily totals.

Each run of the totals job appends without a key check, so reruns leave
repeated keys.  Compaction keeps, per (customer, day), the row with the
latest written_at and among those the largest total (NaN above numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.serving import latest_silver_per_key
from ledgerloom.schemas import TOTALS_KEY


def compact_silver(silver: DataFrame) -> DataFrame:
    """One row per (customer, day): the latest total known, with its written_at."""
    return latest_silver_per_key(silver).select(*TOTALS_KEY, "daily_total", "written_at")


def silver_as_of(silver: DataFrame, as_of: str = "2024-12-01 00:00:00") -> DataFrame:
    """Silver as it stood at ``as_of``, compacted: rows written later are ignored."""
    return compact_silver(silver.where(F.col("written_at") <= F.lit(as_of).cast("timestamp_ntz")))


def silver_history(silver: DataFrame) -> DataFrame:
    """Every daily total that silver has ever given, with the period in which it held.

    A run that repeats the total known before starts no new period; one that
    returns to an older total does.  ``valid_to`` is NULL for the total that
    still holds.  Of several totals written at the same moment the largest
    counts, and a NULL day is a key of its own.
    """
    # A key has one row per run that wrote it, so all of its rows fit in one task.
    runs = Window.partitionBy(*TOTALS_KEY).orderBy("written_at", "daily_total")
    latest = silver.select(*TOTALS_KEY, "daily_total", "written_at").withColumn("_next", F.lead("written_at").over(runs)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("written_at")))
    changes = latest.withColumn("_first", F.lag("written_at").over(runs).isNull()).withColumn(
        "_same", F.lag("daily_total").over(runs).eqNullSafe(F.col("daily_total"))).where(F.col("_first") | ~F.col("_same"))
    return changes.select(
        *TOTALS_KEY,
        F.row_number().over(runs).alias("version"),
        "daily_total",
        F.col("written_at").alias("valid_from"),
        F.lead("written_at").over(runs).alias("valid_to"),
    )


def silver_rerun_conflicts(silver: DataFrame) -> DataFrame:
    """Keys that silver holds with two or more different totals, with their spread and write times."""
    return (
        silver.groupBy(*TOTALS_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("daily_total").alias("n_values"),
            F.min("daily_total").alias("min_total"),
            F.max("daily_total").alias("max_total"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
        .where(F.col("n_values") >= 2)
    )


def stamp_run(totals: DataFrame) -> DataFrame:
    """Totals of one run with the run's commit time as written_at (wall clock, no zone)."""
    return totals.select(*TOTALS_KEY, "daily_total", F.localtimestamp().alias("written_at"))


# SQL cross-checks (DuckDB, over a view named silver_totals).
_LATEST = """QUALIFY row_number() OVER (
  PARTITION BY customer_id, transaction_date ORDER BY written_at DESC, daily_total DESC NULLS LAST) = 1"""

# Latest total per key.
COMPACT_SILVER_SQL = f"""
SELECT customer_id, transaction_date, daily_total, written_at FROM silver_totals {_LATEST}
"""

# Latest total per key as of 2024-12-01.
SILVER_AS_OF_SQL = f"""
SELECT customer_id, transaction_date, daily_total, written_at FROM silver_totals
WHERE written_at <= TIMESTAMP '2024-12-01 00:00:00' {_LATEST}
"""

# Keys held with different totals.
RERUN_CONFLICTS_SQL = """
SELECT customer_id, transaction_date, count(*) AS n_rows, count(DISTINCT daily_total) AS n_values,
  min(daily_total) AS min_total, max(daily_total) AS max_total,
  min(written_at) AS first_written, max(written_at) AS last_written
FROM silver_totals GROUP BY 1, 2 HAVING count(DISTINCT daily_total) >= 2
"""

# Periods in which each total held.
SILVER_HISTORY_SQL = """
WITH runs AS (
  SELECT customer_id, transaction_date, written_at, max(daily_total) AS daily_total FROM silver_totals GROUP BY ALL
), compared AS (
  SELECT *, row_number() OVER w AS run, lag(daily_total) OVER w AS before FROM runs
  WINDOW w AS (PARTITION BY customer_id, transaction_date ORDER BY written_at)
), changes AS (SELECT * FROM compared WHERE run = 1 OR daily_total IS DISTINCT FROM before)
SELECT customer_id, transaction_date, row_number() OVER w AS version, daily_total, written_at AS valid_from,
  lead(written_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY customer_id, transaction_date ORDER BY written_at)
"""
