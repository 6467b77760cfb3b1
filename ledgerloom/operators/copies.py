"""Identical copies of raw rows.

A landing file can be loaded twice, so bronze may hold several identical
copies of a row; rows equal in (source_file, row_idx) are copies.  Operators
that must treat copies one by one count them with an aggregate (partial
before the shuffle, so a row with a huge number of copies costs one row per
map task) and, where copies must be emitted again, re-expand the count in
bounded chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_CHUNK = 100_000


def count_copies(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """One row per distinct row with the number of its copies.

    Copies are identical in every column, so grouping on all columns counts
    them with a hash aggregate (NULLs group together, NaN equals NaN).
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count: str, chunk: int = COPY_CHUNK, index: str | None = None) -> DataFrame:
    """Repeat each row ``count`` times (0 drops it); large counts are split into chunks across tasks.

    With ``index`` set, each repeat carries its 1-based copy number in that column.
    """
    with_chunks = df.where(F.col(count) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / chunk).cast("long")))
    )
    # Chunks of a big row go to different tasks, and so do the same chunks of different rows.
    spread = with_chunks.repartition("_chunk", *df.columns)
    in_chunk = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_chunk") * chunk)
    out = spread.withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    if index:
        out = out.withColumn(index, F.col("_chunk") * chunk + F.col("_rep"))
    return out.drop("_chunk", "_rep")
