"""Dense row numbers in a total order, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task, and over a window partitioned by a group it moves a whole group into
one task, so one hot file or key would stall the job.  Here rows are range
partitioned on the ordering columns (Spark samples the keys to pick balanced
bounds, splitting a big group across tasks), sorted within partitions and
materialized once.  Each partition's row count then gives its offset: a
table with one row per partition, so its size is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import durable

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    *,
    name: str = "seq",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order_by`` (which must be a total order)."""
    spark = df.sparkSession
    # Without an explicit count, adaptive execution may merge small range partitions;
    # partition ids are read in the same stage, so they stay consistent.
    parted = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ranged = (
        parted.sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    ranged = durable(ranged)
    sizes = ranged.groupBy("_part").agg((F.max("_pos") + 1).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (
        ranged.join(F.broadcast(offset_table), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(start))
        .drop("_part", "_pos", "_offset")
    )


def number_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    name: str = "idx",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the position of each row within its group, counting from ``start``.

    Rows get one global sequence over (group, order) from the
    range-partitioned numbering, which splits a hot group across tasks, and a
    group's first row is found by a pre-aggregated ``min`` per group; the join
    back of a hot group is a skewed join that adaptive execution splits.
    """
    seq = "_group_seq"
    numbered = number_rows(df, [*group_by, *order_by], name=seq, partitions=partitions)
    firsts = numbered.groupBy(*group_by).agg(F.min(seq).alias("_group_first"))
    return (
        numbered.join(firsts, [numbered[g].eqNullSafe(firsts[g]) for g in group_by])
        .select(numbered["*"], "_group_first")
        .withColumn(name, F.col(seq) - F.col("_group_first") + F.lit(start))
        .drop(seq, "_group_first")
    )
