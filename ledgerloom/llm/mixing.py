"""Mix sources to target weights by drawing documents, repeats included.

Each source gets a target in words.  A document of a source is expected
``target / source size`` times: the whole part is certain, and the rest is an
inclusion probability.  The extra copies are drawn by Pareto order sampling:
documents are ranked by the odds of a random number divided by the odds of
their inclusion, and the ranking is cut where the source's words reach its
target.  The cut is found from a histogram of the ranking, so no source is
ever sorted as a whole, and the sample has a fixed size in words whatever the
random numbers are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name, spaced_word_count
from ledgerloom.operators.sequence import number_rows
from ledgerloom.session import durable

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Ranks fall into this many bins per source; only the bin at the cut is sorted.
RANK_BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among sources by weight.

    ``sizes`` has ``source`` and ``source_size`` (words).  Sources in code
    point order, NULL last, take ``weights`` in turn.  No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by
    weight until none is above.  Adds ``target``.
    """
    placed = number_rows(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], name="_place", start=0)
    turn = (F.col("_place") % len(weights) + 1).cast("int")
    weighed = durable(placed.select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("w"),
        (F.col("source_size") * max_repeats).cast("double").alias("most")), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("w") * level
        row = weighed.agg(F.count(F.when(capped, 1)).alias("n"), F.sum(F.when(capped, F.col("most"))).alias("used"),
                          F.sum(F.when(~capped, F.col("w"))).alias("w")).first()
        if row["n"] == full or not row["w"]:
            break
        full, level = row["n"], (total - (row["used"] or 0.0)) / row["w"]
    return weighed.select("source", "source_size", F.least("most", F.col("w") * level).alias("target"))


def draw_copies(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc_id``, ``source``, ``row_key`` (a hash
    of all its columns), ``occurrence`` (1, 2, ... among identical rows),
    ``size`` in words, ``source_size``, ``target`` and ``copies``.  Only
    whole documents are taken, so a source misses its target by at most half
    of the document at the cut.  Draws depend on the row's content, the
    occurrence and ``seed`` alone: reruns agree on any cluster.  Documents
    without text have size 0 and get the certain copies only.
    """
    slim = docs.select(
        "doc_id", "source", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_key"),
        spaced_word_count(F.col("text")).alias("size"),
    ).groupBy("doc_id", "source", "row_key", "size").agg(F.count(F.lit(1)).alias("_same"))
    slim = durable(slim.withColumn("occurrence", F.explode(F.sequence(F.lit(1).cast("long"), "_same"))).drop("_same"),
                   "sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = durable(source_targets(sizes, weights, max_repeats), "targets")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "row_key", "occurrence"), 11) + 0.5) / 2.0**53
    of_source = targets.select(F.col("source").alias("_s"), "source_size", "target")
    drawn = slim.join(of_source, slim["source"].eqNullSafe(of_source["_s"])).drop("_s").withColumn(
        "certain", F.floor(expected)).withColumn("inclusion", expected - F.col("certain")).withColumn("_u", random)
    # Pareto rank, as odds / (1 + odds) so that it lies between 0 and 1.
    odds = _odds("_u") / _odds("inclusion")
    drawn = drawn.withColumn("rank", F.when(F.col("inclusion") > 0, odds / (1 + odds))).drop("_u")
    drawn = drawn.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))

    source = ["source"]
    bins = drawn.where("rank is not null").groupBy(*source, "bin").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("all"), F.first("inclusion").alias("p"))
    upto = F.sum("words").over(Window.partitionBy(*source).orderBy("bin"))
    wanted = F.col("all") * F.col("p")
    cut = bins.withColumn("before", upto - F.col("words")).withColumn("wanted", wanted).where(
        (F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
    cut = durable(cut.select(F.col("source").alias("_s"), F.col("bin").alias("cut_bin"), "before", "wanted"), "cuts")

    placed = drawn.join(cut, drawn["source"].eqNullSafe(cut["_s"]), "left").drop("_s")
    at_cut = placed.where("bin = cut_bin")
    run = Window.partitionBy(*source, "bin").orderBy("rank", "doc_id", "row_key", "occurrence")
    before = F.col("before") + F.sum("size").over(run.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    at_cut = at_cut.withColumn("_b", before).withColumn(
        "extra", (F.col("_b") < F.col("wanted")) & (F.col("_b") + F.col("size") - F.col("wanted") <= F.col("wanted") - F.col("_b")))
    others = placed.where("not (bin <=> cut_bin) or bin is null").withColumn("extra", F.coalesce(F.expr("bin < cut_bin"), F.lit(False)))
    columns = ["doc_id", "source", "row_key", "occurrence", "size", "source_size", "target",
               (F.col("certain") + F.col("extra").cast("long")).alias("copies")]
    return others.select(*columns).union(at_cut.select(*columns))


def _odds(name: str) -> Column:
    return F.col(name) / (1 - F.col(name))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``draw_copies`` takes it, with the columns of ``docs``."""
    taken = draw_copies(docs, **options).groupBy("doc_id", "row_key").agg(F.sum("copies").alias("_n")).where("_n > 0")
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "_n")
    key = free_name(docs, "_row_key")
    keyed = docs.withColumn(key, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])).dropDuplicates(["doc_id", key])
    joined = keyed.join(taken, (keyed[key] == taken["_key"]) & keyed["doc_id"].eqNullSafe(taken["_id"]))
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), taken["_n"]))
    return joined.select(*[keyed[c] for c in docs.columns], repeated.alias(free_name(docs, "_copy"))).select(
        *[f"`{c}`" for c in docs.columns])
