"""What a stream writes batch by batch, keyed by batch id and folded now and then.

Each micro-batch writes one folder, which a replay of the batch overwrites.
Every so many batches the earlier ones are merged into one table, so that a read
goes through that table and the batches since, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.versions import TableVersions

FOLD_EVERY = 50
_ADAPTIVE = "spark.sql.adaptive.enabled"


def start_batches(spark: SparkSession, handler: Callable[[DataFrame, int], None], stream: DataFrame, checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called for every micro-batch and its id.

    A stream runs in a session of its own with adaptive execution off, where a
    batch of any size is dealt to the full number of shuffle partitions.  What
    ``handler`` computes is planned as ``spark`` plans it instead.
    """
    adaptive = spark.conf.get(_ADAPTIVE)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.sparkSession.conf.set(_ADAPTIVE, adaptive)
        handler(batch, epoch)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class EpochLog:
    """The batches that a stream has written to ``name`` under ``root``.

    ``merge`` turns rows of several batches into fewer rows that mean the
    same, and keeps their ``epoch`` column.  Without it batches are never folded.
    A batch folds only batches before it, which are committed and never replayed.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, merge: Callable[[DataFrame], DataFrame] | None = None, *,
                 schema: str | None = None, partition_by: Sequence[str] = (), fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.merge = merge
        self.schema = schema
        self.partition_by = list(partition_by)
        self.fold_every = fold_every
        self.folded = TableVersions(spark, f"{self.path}-folded")

    def _since(self, start: int) -> str:
        return f"{self.path}/from-{start}"

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out so that a partition gets few files, and several tasks if it is large."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write one batch's rows, in place of those of an earlier attempt; earlier batches are folded first if due."""
        start = self.folded.latest()[0]
        if self.merge and epoch - start >= self.fold_every:
            self.fold(epoch)
            start = self.folded.latest()[0]
        self._gathered(rows).write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self._since(start)}/epoch={epoch}")

    def written(self, epoch: int) -> DataFrame:
        """The rows of batch ``epoch``, as ``write`` has just stored them."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        start = self._since(self.folded.latest()[0])
        return reader.option("basePath", start).parquet(f"{start}/epoch={epoch}")

    def fold(self, before: int) -> None:
        """Merge all batches before ``before`` into one table, then read that instead of them."""
        rows = self.read(before)
        if rows is None or before <= self.folded.latest()[0]:
            return
        self.folded.publish({"rows": self._gathered(self.merge(rows))}, version=before, partition_by=self.partition_by)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Rows of all batches (only those before ``before`` if given) with their ``epoch``, or None without any."""
        merged = self.folded.table("rows", self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        try:
            recent = reader.parquet(self._since(self.folded.latest()[0]))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            recent = None
        found = [rows.withColumn("epoch", F.col("epoch").cast("long")) for rows in (merged, recent) if rows is not None]
        if not found:
            return None
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        return rows if before is None else rows.where(F.col("epoch") < before)
