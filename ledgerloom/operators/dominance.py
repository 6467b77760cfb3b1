"""Counting, for every row, the rows that dominate it in two orders, without pairing rows.

``count_dominating(df, x, y, key)`` gives each row the number of rows
(itself included) whose ``x`` is at most its ``x`` and whose ``y`` is at
least its ``y``.  Pairing rows would grow with the square of the input; here

1. rows get ranks ``rx`` (ascending ``x``) and ``ry`` (descending ``y``)
   from the range-partitioned numbering, and thresholds ``r`` and ``t``
   that include ties;
2. the counted rows are those with ``rx <= r`` and ``ry <= t``.  Rows are cut
   into at most ``MAX_BLOCKS`` blocks of consecutive ``rx``.  Rows of the
   query's own block are counted by a sweep over that block alone; rows of
   earlier blocks by a sweep over bands of ``ry``, each band starting from
   per-block counts of the bands before it.

Both sweeps run in ``applyInPandas`` over one block or one band, whose size
is bounded by the block size, with a Fenwick tree in plain Python.  An
input size does not change the method.  The only
data that passes through the driver is the band-by-block count table, at
most ``MAX_BLOCKS`` squared numbers whatever the input size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import number_rows

MAX_BLOCKS = 256


def _sweep_functions(offsets: list[list[int]]):
    """The two per-group sweeps, built here so that they ship to Python workers by value."""

    def fenwick_add(tree, i, v):
        n = len(tree) - 1
        while i <= n:
            tree[i] += v
            i += i & -i

    def fenwick_sum(tree, i):
        s = 0
        while i > 0:
            s += tree[i]
            i -= i & -i
        return s

    def fenwick_from(counts):
        tree = [0] + list(counts)
        n = len(counts)
        for i in range(1, n + 1):
            j = i + (i & -i)
            if j <= n:
                tree[j] += tree[i]
        return tree

    def result(keys, counts):
        return pd.DataFrame({"key": pd.Series(keys, dtype=object), "n": pd.Series(counts, dtype="int64")})

    def within_block(pdf):
        """Rows of one block: for each query, points of the block with rx <= r and ry <= t."""
        ys = sorted(pdf.loc[pdf["kind"] == 0, "y"].tolist())
        tree = [0] * (len(ys) + 1)
        keys, counts = [], []
        for row in pdf.sort_values(["x", "kind"], kind="stable").itertuples(index=False):
            if row.kind == 0:
                fenwick_add(tree, bisect_left(ys, row.y) + 1, 1)
            else:
                keys.append(row.key)
                counts.append(fenwick_sum(tree, bisect_right(ys, row.y)))
        return result(keys, counts)

    def across_blocks(pdf):
        """Rows of one band of ry: for each query, points of earlier blocks with ry <= t."""
        tree = fenwick_from(offsets[int(pdf["band"].iloc[0])])
        keys, counts = [], []
        for row in pdf.sort_values(["y", "kind"], kind="stable").itertuples(index=False):
            if row.kind == 0:
                fenwick_add(tree, int(row.block) + 1, 1)
            else:
                keys.append(row.key)
                counts.append(fenwick_sum(tree, int(row.block)))
        return result(keys, counts)

    return within_block, across_blocks


def count_dominating(df: DataFrame, x: str, y: str, key: str, *, block_rows: int | None = None) -> DataFrame:
    """(key, n): rows with ``x`` at most and ``y`` at least the row's own, itself included.

    ``key`` must be unique; ``x`` and ``y`` must not be NULL.
    """
    rows = df.select(key, x, y)
    total = rows.count()
    if total == 0:
        return rows.sparkSession.createDataFrame([], f"{key} string, n long")
    size = block_rows or math.ceil(total / MAX_BLOCKS)
    blocks = math.ceil(total / size)
    rx = number_rows(rows, [x, key], name="rx")
    r = rx.groupBy(x).agg(F.max("rx").alias("r"))
    ry = number_rows(rows, [F.desc(y), key], name="ry").select(key, "ry")
    t = ry.join(rows.select(key, y), key).groupBy(y).agg(F.max("ry").alias("t"))
    ranked = rx.join(ry, key).join(r, x).join(t, y).select(
        F.col(key).alias("key"), "rx", "ry", "r", "t",
        ((F.col("rx") - 1) / size).cast("long").alias("block"),
        ((F.col("r") - 1) / size).cast("long").alias("query_block"),
    )

    points = ranked.select("key", F.lit(0).alias("kind"), F.col("rx").alias("x"), F.col("ry").alias("y"), "block")
    queries = ranked.select(
        "key", F.lit(1).alias("kind"), F.col("r").alias("x"), F.col("t").alias("y"), F.col("query_block").alias("block")
    )
    band = ((F.col("y") - 1) / size).cast("long")
    counts = points.groupBy(band.alias("band"), "block").agg(F.count(F.lit(1)).alias("c")).collect()
    offsets = [[0] * blocks for _ in range(blocks)]
    per_band = [[0] * blocks for _ in range(blocks)]
    for c in counts:
        per_band[int(c["band"])][int(c["block"])] += int(c["c"])
    for b in range(1, blocks):
        offsets[b] = [offsets[b - 1][j] + per_band[b - 1][j] for j in range(blocks)]
    within_block, across_blocks = _sweep_functions(offsets)
    schema = "key string, n long"
    within = points.unionByName(queries).groupBy("block").applyInPandas(within_block, schema)
    across = points.unionByName(queries).withColumn("band", band).groupBy("band").applyInPandas(across_blocks, schema)
    return (
        within.join(across.withColumnRenamed("n", "m"), "key")
        .select(F.col("key").alias(key), (F.col("n") + F.col("m")).alias("n"))
    )
