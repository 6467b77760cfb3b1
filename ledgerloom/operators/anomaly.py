"""Scoring raw amounts against each customer's usual spending.

The model is, per customer, the quartiles of log10(amount) over its clean
rows (deduplicated, positive, present customer, numeric).  Quartiles come
from mergeable quantile sketches, so the hottest customer is summarized per
map task before the shuffle.  A transaction is anomalous when its amount is
not a positive number or lies above the upper fence
``q75 + fence * (q75 - q25)`` in log space: a thousandfold outlier sits
about three decades above typical spending.  A customer's quartiles are
blended with those of all clean rows, by how many clean rows the customer
has, so scores change gradually as a customer's history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.session import durable


def fit_spending(bronze: DataFrame, accuracy: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Per-customer and overall quartiles of log10 amount over clean rows, from one pass.

    A rollup over customer_id gives each customer's quartiles and the overall
    ones together; the result has one row per customer and is materialized
    once, since both the overall row and the per-customer rows are read.
    """
    clean = clean_transactions(bronze, values=("customer_id", "amount")).where(~F.isnan("amount")).select(
        "customer_id", F.log10("amount").alias("_log")
    )
    q = F.percentile_approx("_log", [0.25, 0.5, 0.75], accuracy)
    fitted = durable(
        clean.rollup("customer_id").agg(
            F.grouping("customer_id").alias("_overall"), F.count(F.lit(1)).alias("_n"), q.alias("_q")
        ),
        "spending_model",
    )
    per_customer = fitted.where(F.col("_overall") == 0).select(
        "customer_id", F.col("_n").alias("n_clean"), F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )
    overall = fitted.where(F.col("_overall") == 1).select(
        F.col("_q")[0].alias("g25"), F.col("_q")[1].alias("g50"), F.col("_q")[2].alias("g75")
    )
    return per_customer, overall


def score_amounts(
    bronze: DataFrame, fence: float = 2.0, prior_rows: float = 5.0, history: DataFrame | None = None
) -> DataFrame:
    """Every distinct raw row with its customer's typical amount, a log-ratio score and an anomaly flag.

    The model is fitted on ``history`` (by default the scored rows themselves).
    The quartiles of all customers count as much as ``prior_rows`` rows of
    the customer's own; an unknown customer is judged by them alone.
    """
    per_customer, overall = fit_spending(bronze if history is None else history)
    g = overall.first()
    g25, g50, g75 = (g["g25"], g["g50"], g["g75"]) if g is not None else (None, None, None)
    rows = bronze.select("source_file", "row_idx", "transaction_id", "customer_id", "amount").distinct()
    scored = rows.join(per_customer, "customer_id", "left")
    own = F.col("n_clean") / (F.col("n_clean") + prior_rows)
    q25, q50, q75 = (
        F.coalesce(F.col(name) * own + F.lit(overall_value) * (1 - own), F.lit(overall_value))
        for name, overall_value in (("q25", g25), ("q50", g50), ("q75", g75))
    )
    upper = q75 + F.lit(fence) * (q75 - q25)
    usable = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") > 0)
    log_amount = F.when(usable, F.log10("amount"))
    return scored.select(
        "source_file",
        "row_idx",
        "transaction_id",
        "customer_id",
        "amount",
        F.pow(F.lit(10.0), q50).alias("typical_amount"),
        F.pow(F.lit(10.0), upper).alias("upper_bound"),
        (log_amount - q50).alias("score"),
        (~usable | (log_amount > upper)).alias("is_anomaly"),
    )
