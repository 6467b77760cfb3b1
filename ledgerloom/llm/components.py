"""Connected components of a graph given as a table of edges.

Each round every node joins the neighbour (or itself) that comes first in a
random order drawn anew for the round, and the graph is contracted to the
chosen nodes.  A constant share of the nodes disappears per round, so long
chains end after a logarithmic number of rounds.  Minima are pre-aggregated,
so a node with very many edges costs one row per map task; rounds are written
to the shared checkpoint folder and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import durable


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to one node of its component.

    ``edges`` has the LONG columns ``a`` and ``b``; direction, repeats and
    loops do not matter.  Returns ``node`` and ``root``; all nodes of a
    component share the same root.  Without edges the result is empty.
    """
    edges = durable(_tidy(edges), "edges")
    roots: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(F.lit(turn), c)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b"))).alias("m"))
        chosen = durable(
            first.select(F.col("a").alias("node"),
                         F.when(F.col("m.o") < order(F.col("a")), F.col("m.b")).otherwise(F.col("a")).alias("to")),
            "component-step",
        )
        if roots is None:
            roots = chosen.withColumnRenamed("to", "root")
        else:
            step = chosen.withColumnRenamed("node", "root")
            roots = durable(
                roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        ends = [chosen.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b")
        edges = durable(_tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "edges")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def _tidy(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
