"""Landing files: creation time, landing time and late landing.

A file's creation time is in its name; its landing time is when it arrived.
A file that landed over an hour after creation is late, and later-created
files that landed before it have overtaken it.

``overtaken`` is a two-sided count (created later, landed earlier).  It is
computed without pairing files: with ``a`` = created later, ``b`` = landed
earlier and ``d`` = created no later and landed no earlier,
``a and b = a + b - 1 + d`` for every other file.  ``a`` and ``b`` are ranks
in creation and landing order (range-partitioned numbering), and ``d`` is a
dominance count over late files only: a file whose delay window contains a
late file's window is itself late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.files import file_created_at
from ledgerloom.operators.dominance import count_dominating
from ledgerloom.operators.sequence import number_rows
from ledgerloom.session import durable

LATE_AFTER_SECONDS = 3600


def landed_files(bronze: DataFrame) -> DataFrame:
    """One row per source file: name, creation time from the name, landing time."""
    return (
        bronze.groupBy("source_file")
        .agg(F.min("landed_at").alias("landed_at"))
        .select("source_file", file_created_at("source_file").alias("created_at"), "landed_at")
    )


def _delay_micros(created: str, landed: str):
    return F.timestamp_diff("MICROSECOND", F.col(created), F.col(landed))


def late_landed_files(bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Files that landed more than ``late_after_seconds`` after creation, their delay and overtakers."""
    # One row per file, materialized once: every rank below reads it, not bronze.
    files = durable(landed_files(bronze).where(F.col("created_at").isNotNull()))
    late_cond = _delay_micros("created_at", "landed_at") > late_after_seconds * 1_000_000
    total = files.count()

    by_created = number_rows(files, ["created_at", "source_file"], name="_c_seq")
    created_le = by_created.groupBy("created_at").agg(F.max("_c_seq").alias("_created_le"))
    by_landed = number_rows(files, ["landed_at", "source_file"], name="_l_seq")
    landed_lt = by_landed.groupBy("landed_at").agg((F.min("_l_seq") - 1).alias("_landed_lt"))

    late = files.where(late_cond)
    # d: files created no later and landed no earlier; only late files can contain a late file's window.
    contained = count_dominating(late.select("source_file", "created_at", "landed_at"), "created_at", "landed_at",
                                 "source_file").withColumnRenamed("n", "_d")
    result = late.join(created_le, "created_at").join(landed_lt, "landed_at").join(contained, "source_file", "left")
    overtaken = (
        (F.lit(total) - F.col("_created_le")) + F.col("_landed_lt") - F.lit(total) + F.coalesce("_d", F.lit(0))
    )
    return result.select(
        "source_file",
        "created_at",
        "landed_at",
        F.floor(_delay_micros("created_at", "landed_at") / 1_000_000).cast("long").alias("delay_seconds"),
        overtaken.cast("long").alias("overtaken"),
    )


# SQL cross-check (DuckDB): late files with a direct count of overtaking files.
LATE_LANDED_FILES_SQL = """
WITH f AS (
  SELECT source_file, min(landed_at) AS landed_at,
    try_strptime(regexp_extract(source_file, 'transactions_batch_(\\d{8}_\\d{6}_\\d{6})\\.csv', 1), '%Y%m%d_%H%M%S_%f') AS created_at
  FROM txn_bronze GROUP BY source_file
)
SELECT a.source_file, a.created_at, a.landed_at,
  floor((epoch_us(a.landed_at) - epoch_us(a.created_at)) / 1000000)::BIGINT AS delay_seconds,
  (SELECT count(*) FROM f b WHERE b.created_at > a.created_at AND b.landed_at < a.landed_at) AS overtaken
FROM f a WHERE a.landed_at > a.created_at + INTERVAL 1 HOUR
"""
