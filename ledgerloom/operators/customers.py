"""How customers behave over time, and copies of their data without their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_mixed_time
from ledgerloom.functions.money import round_money
from ledgerloom.operators.cleaning import FIRST_COPY_CTE, is_valid, surviving_rows

_HOUR = 3600


def velocity_alerts(bronze: DataFrame, min_count: int = 3) -> DataFrame:
    """Clean purchases that are at least the ``min_count``-th of their customer within 60 minutes.

    Purchases meet by customer and hour: each also joins the following hour as
    context for it.  A customer with very many purchases is thus spread over as
    many tasks as there are hours.  Rows without a real date and time are left out.
    """
    first = surviving_rows(bronze, values=("customer_id", "amount", "transaction_date"))
    timed = first.where(is_valid()).withColumn("event_time", parse_mixed_time("transaction_date")).where("event_time is not null")
    # Counted on the clock's own days, without a time zone.
    second = F.unix_date(F.to_date("event_time")) * F.lit(86_400).cast("long") + F.hour("event_time") * _HOUR + F.minute("event_time") * 60 + F.second("event_time")
    hour = F.call_function("div", F.col("_second"), F.lit(_HOUR))
    met = timed.withColumn("_second", second).withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_hour", hour + F.col("_later"))
    last_hour = Window.partitionBy("customer_id", "_hour").orderBy("_second").rangeBetween(-_HOUR, 0)
    counted = met.select(
        "transaction_id", "customer_id", "event_time", "amount", F.count(F.lit(1)).over(last_hour).alias("n_hour"),
        round_money(F.sum("amount").over(last_hour)).alias("spend_hour"), "_later")
    return counted.where((F.col("_later") == 0) & (F.col("n_hour") >= min_count)).drop("_later")


def weekly_retention(totals: DataFrame) -> DataFrame:
    """Per week of first purchase, how many of its customers buy in each later week.

    A customer buys in a week, Monday to Sunday, that has a total which is not NULL.
    """
    weeks = totals.where("daily_total is not null").groupBy("customer_id").agg(F.collect_set(F.trunc("transaction_date", "week")).alias("weeks"))
    buys = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = buys.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active"))
    # Everybody buys in their own first week.
    size = active.where("weeks_since = 0").select("cohort_week", F.col("active").alias("cohort_size"))
    return active.join(size, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def pseudonym(customer_id: Column, secret: str) -> Column:
    """A name for ``customer_id`` that only the holder of ``secret`` can find again; NULL stays NULL.

    The text is hashed twice with the secret, so neither a list of all customers
    nor a longer text with the same start gives a pseudonym away.
    """
    return F.concat(F.lit("P"), F.sha2(F.concat(F.lit(f"{secret}\x01"), F.sha2(F.concat(F.lit(f"{secret}\x00"), customer_id), 256)), 256))


# SQL cross-checks (DuckDB).
_TIME = r"""coalesce(
  try_strptime(nullif(regexp_extract(transaction_date, '^\s*(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}:\d{2})', 1), ''), '%Y-%m-%dT%H:%M:%S'),
  try_strptime(nullif(regexp_extract(transaction_date, '^\s*(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2})', 1), ''), '%d/%m/%Y %H:%M'))"""

# At least three purchases within an hour.
VELOCITY_ALERTS_SQL = f"""
WITH {FIRST_COPY_CTE}, timed AS (
  SELECT transaction_id, customer_id, {_TIME} AS event_time, amount FROM kept WHERE amount > 0 AND customer_id IS NOT NULL
)
SELECT transaction_id, customer_id, event_time, amount, count(*) OVER hour AS n_hour, round(sum(amount) OVER hour, 2) AS spend_hour
FROM timed WHERE event_time IS NOT NULL
WINDOW hour AS (PARTITION BY customer_id ORDER BY event_time RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW)
QUALIFY n_hour >= 3
"""

# Customers who come back, by week of first purchase.
WEEKLY_RETENTION_SQL = """
WITH buys AS (
  SELECT DISTINCT customer_id, date_trunc('week', transaction_date)::DATE AS week FROM served_totals WHERE daily_total IS NOT NULL
), cohorts AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM buys),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
