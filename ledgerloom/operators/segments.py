"""Group customers by how much, how often and how recently they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_money
from ledgerloom.session import durable

MEASURES = ["n_days", "spend", "days_since"]
# K-means ends in a different local optimum from each start; the best of these is kept.
STARTS = 8


def customer_measures(totals: DataFrame) -> DataFrame:
    """Days with a purchase, spend, and days since the last one; totals that are no finite number are ignored."""
    finite = F.col("daily_total").isNotNull() & ~F.isnan("daily_total") & (F.abs("daily_total") != float("inf"))
    per_customer = totals.where(finite).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"), round_money(F.sum("daily_total")).alias("spend"), F.max("transaction_date").alias("last_day"))
    newest = totals.where(finite).agg(F.max("transaction_date").alias("newest"))  # one row
    return per_customer.crossJoin(F.broadcast(newest)).select(
        "customer_id", "n_days", "spend", F.datediff("newest", "last_day").alias("days_since"))


def segment_customers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's measures and ``segment``, numbered from 1 by mean spend, largest first.

    The measures are scaled to mean 0 and variance 1 and clustered by k-means.
    Equal customers share a segment, so there are fewer than ``k`` segments if
    there are fewer different customers.
    """
    measured = durable(customer_measures(totals), "customer-measures")
    spread = measured.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scaled = [((F.col(m) - spread[f"mean_{m}"]) / spread[f"std_{m}"]) if spread[f"std_{m}"] else F.lit(0.0) for m in MEASURES]
    placed = measured.withColumn("point", F.array(*scaled))
    points = durable(placed.groupBy("point").agg(F.count(F.lit(1)).cast("double").alias("weight")), "customer-points")
    few = points.limit(k + 1).count()
    if few <= k:
        # At most k rows.
        named = points.select("point", F.row_number().over(Window.orderBy("point")).alias("group"))
        grouped = placed.join(F.broadcast(named), "point")
    else:
        vectors = points.select(array_to_vector("point").alias("features"), "weight")
        runs = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=60, tol=1e-6).fit(vectors) for seed in range(STARTS)]
        best = min(runs, key=lambda run: (-sum(size > 0 for size in run.summary.clusterSizes), run.summary.trainingCost))
        grouped = best.setPredictionCol("group").transform(placed.withColumn("features", array_to_vector("point")))
    grouped = durable(grouped.select("customer_id", *MEASURES, "group"), "customer-groups")
    ranked = grouped.groupBy("group").agg(F.avg("spend").alias("mean")).select(
        "group", F.row_number().over(Window.orderBy(F.desc("mean"), "group")).alias("segment"))
    return grouped.join(F.broadcast(ranked), "group").select("customer_id", *MEASURES, "segment")
