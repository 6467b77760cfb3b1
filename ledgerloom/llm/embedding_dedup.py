"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits space again and again, at every level by another random
direction and in every node at the median of a sample.  Vectors close to a split go to both sides (spill), so a similar
pair rarely ends in different leaves, and with several trees hardly ever in
all of them.  Vectors are compared within their leaves, exactly and in double
precision, and linked pairs are united to groups.

Identical vectors are collapsed first.  A leaf returns how many links each
vector has and a spanning forest, never the pairs; a pair that shares several
leaves is counted in the first of them.  Large leaves are compared block by
block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ledgerloom.llm.components import component_roots
from ledgerloom.session import durable

MIN_COSINE = 0.93
TREES = 8
# Trees are fitted on at most about this many vectors; every vector is then sent through them.
SAMPLE_ROWS = 50_000
LEAF_ROWS = 2_000
# From this depth on, which two billion vectors reach, leaves grow and are compared in more blocks.
MAX_DEPTH = 20
# A median is taken over at least about so many vectors.
MEDIAN_ROWS = 8
# Half width, on unit vectors, of the band around a split that goes to both sides.
SPILL = 0.03
BLOCK_ROWS = 2_048


def grow_forest(sample: np.ndarray, depth: int, trees: int, seed: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each tree and level, the direction and the split of every node.

    Where a node holds too little of the sample, the split is the median of the
    nearest node above it that holds enough: directions are drawn independently,
    so that one is about as good.
    """
    draw = np.random.default_rng(seed)
    known = int(np.log2(max(len(sample) // MEDIAN_ROWS, 1)))
    forest = []
    for _ in range(trees):
        node, levels = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            direction = draw.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            at = sample @ direction
            order = np.lexsort((at, node))
            size = np.bincount(node, minlength=2 ** min(level, known))
            middle = np.cumsum(size) - size + (size - 1) // 2
            median = np.where(size > 0, at[order][np.minimum(middle, len(sample) - 1)], 0.0) if len(sample) else np.zeros(len(size))
            levels.append((direction, np.repeat(median, 2 ** max(level - known, 0))))
            if level < known:
                node = node * 2 + (at > median[node])
        forest.append(levels)
    return forest


def leaves_of(vectors: np.ndarray, forest, spill: float = SPILL) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaf ids they fall into, over all trees."""
    rows_out, leaves_out = [], []
    for tree, levels in enumerate(forest):
        rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for direction, splits in levels:
            off = (vectors @ direction)[rows] - splits[node]
            left, right = off <= spill, off > -spill
            rows, node = np.concatenate((rows[left], rows[right])), np.concatenate((node[left] * 2, node[right] * 2 + 1))
        rows_out.append(rows)
        leaves_out.append((tree << 40) + node)
    return np.concatenate(rows_out), np.concatenate(leaves_out)


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out / np.linalg.norm(out / np.abs(out).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(out).max(axis=1, keepdims=True)


def _compare_leaf(width: int, min_cosine: float):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links counted in this block of a leaf: a ``weight`` per vector, and edges of a spanning forest."""
        leaf, block = frame["leaf"].iloc[0], frame["own"].to_numpy()
        ids, copies = frame["vec"].to_numpy(), frame["copies"].to_numpy()
        units = _unit(frame["embedding"], width)
        linked = units @ units.T >= min_cosine
        np.fill_diagonal(linked, False)
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        # A pair counts in the first leaf that it shares.
        held = frame["leaves"].map(lambda v: v[v < leaf])
        row = np.repeat(np.arange(len(ids)), held.map(len))
        if len(row):
            earlier, column = np.unique(np.concatenate(held.to_list()), return_inverse=True)
            member = np.zeros((len(ids), len(earlier)), np.float32)
            member[row, column] = 1
            linked &= member @ member.T == 0
        root = np.arange(len(ids))
        while linked.any():
            best = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            if (best == root).all():
                break
            root = best
        return pd.DataFrame({"vec": ids, "links": linked @ copies, "root": ids[root]})

    return compare


def similar_vectors(vectors: DataFrame, *, min_cosine: float = MIN_COSINE, trees: int = TREES, seed: int = 11) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    to it directly, identical ones included), ``component_id`` (the smallest
    ``vec_id`` that links reach, itself included) and ``kept`` (it is that
    one).  A vector that is NULL or zero, has a NULL or non-finite component
    or has no label links with nothing, and vectors of different lengths never
    link.  Repeated rows count as vectors of their own; an empty table gives
    an empty result.
    """
    usable = F.expr("""label is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))
        and exists(embedding, x -> x <> 0)""")
    # Single-precision vectors travel as they are and are compared in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(kind).alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "key", F.when(F.col("usable"), F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("y"))))
    distinct = durable(
        rows.where("usable").groupBy("key").agg(
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("vec", F.monotonically_increasing_id()), "distinct-vectors")
    counted = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    n, width = counted[0], counted[1] or 1
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    chosen = distinct.where(F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53) < share)
    sample = chosen.select("embedding").toPandas()["embedding"]
    depth = max(0, min(int(np.ceil(np.log2(max(n, 1) / LEAF_ROWS))), MAX_DEPTH))
    forest = vectors.sparkSession.sparkContext.broadcast(
        grow_forest(_unit(sample, width) if len(sample) else np.zeros((0, width)), depth, trees, seed))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row, leaf = leaves_of(_unit(frame["embedding"], width), forest.value)
            order = np.lexsort((leaf, row))
            cuts = np.flatnonzero(np.diff(row[order])) + 1
            yield frame.assign(leaves=np.split(leaf[order], cuts)) if len(frame) else frame.assign(leaves=[])

    placed = distinct.select("vec", "label", "embedding", "copies").mapInPandas(
        assign, f"vec long, label int, embedding {kind}, copies long, leaves array<long>")
    placed = durable(placed, "leaves")
    sent = placed.withColumn("leaf", F.explode_outer("leaves")).withColumn("width", F.size("embedding"))
    group = ["label", "width", "leaf"]
    sizes = durable(sent.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
                    .where("blocks > 1"), "large-leaves")
    sent = sent.join(sizes, group, "left").withColumn("own", F.coalesce(F.expr("pmod(xxhash64(vec), blocks)").cast("int"), F.lit(0)))
    sent = sent.withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    sent = sent.withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))
    linked = durable(sent.select(*group, "a", "b", "vec", "copies", "embedding", "leaves", "own").groupBy(*group, "a", "b")
                     .applyInPandas(_compare_leaf(width, min_cosine), "vec long, links long, root long"), "links")
    links = linked.groupBy("vec").agg(F.sum("links").alias("links"))
    roots = component_roots(linked.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    named = distinct.join(links, "vec").join(roots, distinct["vec"] == roots["node"], "left").select(
        "key", "first", (F.col("copies") - 1 + F.col("links")).alias("n_links"), F.coalesce("root", "vec").alias("root"))
    named = durable(named, "groups")
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    named = durable(named.join(smallest, "root").select("key", "n_links", "component"), "groups")
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
