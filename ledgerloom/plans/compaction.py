"""Fold the logs of a serving stream into the serving tables it writes to.

A stream upserts by logging each batch's rows; a reader merges the stored base
with the log.  Folding writes the merged rows as the new base, so that reads and
restarts go through new batches only.  Each base row remembers the batch that it
came from.  Folding is therefore the same in one run or many, in any order of
batches, and repeating a run that was stopped half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import RAW_COLUMNS, TOTALS_KEY, TXN_KEY, VALUE_COLUMNS
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.versions import TableVersions

# Per serving table: the log of its upserts, its key and its other columns.
_LOGGED = {
    "served_txns": ("serving_log", TXN_KEY, VALUE_COLUMNS),
    "served_totals": ("totals_log", TOTALS_KEY, ["daily_total"]),
}


def fold_log(base: DataFrame, log_rows: DataFrame, batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``base`` after the committed batches of ``log_rows``: per key the row of the largest ``batch_id``.

    Logged rows are whole rows, so their NULLs overwrite, and take their
    batch's ``committed_at`` as ``written_at``.  Rows that a retried batch
    logged twice count once.  A batch is committed when ``batches`` lists it
    with a ``committed_at``; other batches change nothing.  A base without
    ``batch_id`` counts as older than every batch.
    """
    committed = batches.where("committed_at is not null").select("batch_id", F.col("committed_at").alias("written_at"))
    if "batch_id" not in base.columns:
        base = base.withColumn("batch_id", F.lit(None).cast(log_rows.schema["batch_id"].dataType))
    row = F.struct(F.col("batch_id").isNotNull().alias("logged"), "batch_id", *values, "written_at").alias("row")
    both = base.select(*keys, row).unionByName(log_rows.join(committed, "batch_id").select(*keys, row))
    return both.groupBy(*keys).agg(F.max("row").alias("row")).select(
        *keys, *[F.col(f"row.{c}").alias(c) for c in [*values, "written_at", "batch_id"]])


class ServingTables:
    """Both serving tables and the logs of batches not folded yet, kept under ``root``.

    ``initial`` holds the tables ``served_txns``, ``served_totals``,
    ``serving_log`` and ``totals_log`` as they are before the first fold; they
    are only read.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Mapping[str, DataFrame]):
        self.versions = TableVersions(spark, root)
        self.initial = dict(initial)

    def stored(self, name: str) -> DataFrame:
        """A table as last published, or as it was before the first fold."""
        table = self.versions.table(name)
        return self.initial[name] if table is None else table

    def current(self, name: str, batches: DataFrame) -> DataFrame:
        """What a reader gets: the base of ``name`` merged with the committed batches still in its log."""
        log_name, keys, values = _LOGGED[name]
        return fold_log(self.stored(name), self.stored(log_name), batches, keys, values)

    def fold(self, batches: DataFrame) -> None:
        """Fold all committed batches into new bases, then take them out of the logs.

        Readers switch to both bases at once, when both are complete.  Until
        the shortened logs are published as well, folded batches are merged
        again, to the same rows.
        """
        self.versions.publish({name: self.current(name, batches) for name in _LOGGED})
        committed = batches.where("committed_at is not null").select("batch_id")
        logs = [log_name for log_name, _, _ in _LOGGED.values()]
        self.versions.publish({name: self.stored(name).join(committed, "batch_id", "left_anti") for name in logs})


def compact_serving(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold the serving stream's logs into new base tables and return the new raw serving table."""
    read = lambda name: read_table(spark, table_path(data_dir, name))
    names = [name for table, (log_name, _, _) in _LOGGED.items() for name in (table, log_name)]
    tables = ServingTables(spark, root or scratch_path(spark, "serving"), {name: read(name) for name in names})
    tables.fold(read("serving_batches"))
    return tables.stored("served_txns").select(*RAW_COLUMNS, "written_at")


# SQL cross-check (DuckDB): the raw serving table after folding all committed batches.
COMPACTED_SERVING_SQL = """
WITH folded AS (
  SELECT transaction_id, customer_id, amount, transaction_date, merchant, committed_at AS written_at
  FROM serving_log JOIN serving_batches USING (batch_id) WHERE committed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1
)
SELECT * FROM folded
UNION ALL
SELECT transaction_id, customer_id, amount, transaction_date, merchant, written_at FROM served_txns s
WHERE NOT EXISTS (SELECT 1 FROM folded f WHERE f.transaction_id = s.transaction_id)
"""
