"""Find and remove documents that repeat passages of a benchmark.

A benchmark item is cut into windows of consecutive words.  A document is
contaminated by a window that occurs anywhere in it.  Looking up every window
of every document would hash each word ``window`` times, so the scan probes
sparsely: any window of 13 words holds exactly one run of four words that
starts at a multiple of ten, so only those runs are looked up in a broadcast
set of the benchmark's runs.  Around a run that is found, each window is
compared in full, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name, text_key, words
from ledgerloom.session import durable

WINDOW = 13
RUN = 4
# The benchmark's window table is broadcast up to this many rows (under 200 MB of text);
# a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
_PROBE = "array<struct<length:int,run:bigint,p:int>>"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``passage``, its ``length`` in words and the ``items`` that hold it.

    An item with fewer words than ``window`` is one window; one without words
    has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    n = F.size("w")
    starts = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - window, F.lit(0))))
    cut = items.select("item", "w", F.explode(starts).alias("s")).select(
        "item", F.slice("w", F.col("s") + 1, F.lit(window)).alias("w"))
    return cut.groupBy(F.array_join("w", " ").alias("passage")).agg(
        F.max(F.size("w")).alias("length"), F.collect_set("item").alias("items"))


def _run_hash(word_at) -> Column:
    return F.xxhash64(*[word_at(k) for k in range(RUN)])


def _probes(length: int) -> Column:
    """The sampled runs of the words ``w`` that find windows of ``length`` words.

    The run at ``p`` stands for the windows that start at ``p - step + 1`` to
    ``p``.  A window shorter than a run is looked up whole; words past its end
    count as missing.
    """
    run = min(RUN, length)
    step = length - run + 1
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - run, F.lit(0)), F.lit(step))
    probes = F.transform(starts, lambda p: F.struct(
        F.lit(length).alias("length"),
        _run_hash(lambda k: F.get("w", p + k) if k < run else F.lit(None)).alias("run"),
        p.alias("p")))
    return F.when(F.size("w") >= length, probes).otherwise(F.array().cast(_PROBE))


def _surroundings() -> list[Column]:
    """Where the first window of a found run starts, and the words of all its windows."""
    step = F.col("length") - F.least(F.lit(RUN), "length") + 1
    first = F.greatest(F.col("p") - step + 1, F.lit(0))
    words_near = F.slice("w", first + 1, F.col("p") - first + F.col("length"))
    return [first.alias("from"), F.when(F.col("length") > 0, words_near).alias("around")]


def contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows, and of which items.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids, as text, of the items
    found) and ``contaminated`` (at least one word in ``one_in`` is hit).  A
    NULL or empty text has no words and is clean; repeated rows each get a
    row; an empty benchmark finds nothing; items without an id count as hits
    but are not listed.  Other columns are not read.
    """
    windows = durable(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most ``window`` values
    small = windows.count() <= BROADCAST_WINDOWS

    split = windows.select("length", F.split("passage", " ").alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - RUN, F.lit(0)))
    runs = split.select("length", "w", F.explode(starts).alias("p")).select(
        "length", _run_hash(lambda k: F.get("w", F.col("p") + k)).alias("run")).distinct()
    # Length 0 marks the one row that every document keeps, found or not.
    runs = runs.union(docs.sparkSession.createDataFrame([(0, 0)], "length int, run long"))

    read = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    kept = F.array(F.struct(F.lit(0), F.lit(0).cast("long"), F.lit(0))).cast(_PROBE)
    # The probes are a column of their own, so that exploding them stays in generated code;
    # an inner explode would add a filter that computes them a second time.
    probed = read.withColumn("probes", F.concat(kept, *[_probes(length) for length in sorted(lengths)]))
    probed = probed.select("doc_id", "text_key", "w", F.size("w").alias("n_words"), F.explode_outer("probes").alias("probe"))
    row = ["doc_id", "text_key", "n_words", "length"]
    probed = probed.select("doc_id", "text_key", "n_words", "w", "probe.*")
    if small:
        found = probed.join(F.broadcast(runs), ["length", "run"]).select(*row, *_surroundings())
    else:  # a shuffled row must not carry its whole document
        found = probed.select(*row, "run", *_surroundings()).join(runs, ["length", "run"])
    places = F.when(F.size("around") >= F.col("length"), F.sequence(F.lit(0), F.size("around") - F.col("length")))
    near = found.select(
        *row, "from", "around",
        F.explode_outer(F.when(F.col("length") > 0, places)).alias("s"),
    ).select(*row, (F.col("from") + F.col("s")).alias("start"),
             F.when(F.col("length") > 0, F.array_join(F.slice("around", F.col("s") + 1, F.col("length")), " "))
             .alias("passage"))
    listed = windows.select("passage", "items")
    hits = near.join(F.broadcast(listed) if small else listed, "passage", "left").where("length = 0 or items is not null")
    per_doc = hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(F.col("length") == 0, 1)).alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["start"] + x["length"]).alias("end")),
        lambda a: a["n"].cast("long"))
    return (
        per_doc.withColumn("n_hit", covered)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", "text_key", "n_words", "n_hit", "items", "contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` without the contaminated documents, with the same columns."""
    bad = contamination(docs, benchmark, window=window, one_in=one_in).where("contaminated")
    bad = bad.select(F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key")).distinct()
    key = free_name(docs, "_text_key")
    keyed = docs.withColumn(key, text_key(F.col("text")))
    same = (keyed[key] == bad["_bad_key"]) & keyed["doc_id"].eqNullSafe(bad["_bad_id"])
    return keyed.join(bad, same, "left_anti").select(*[keyed[c] for c in docs.columns])
