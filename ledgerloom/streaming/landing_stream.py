"""Loading landing files into bronze as they arrive.

The source is a folder of landing-line Parquet files (file_name, line_no,
file_modified, line), each holding whole landing files, read oldest first.
Each micro-batch is parsed like a batch ingest, files already in bronze are
skipped, and the new rows are appended to bronze as the batch's epoch.  The names
of loaded files are logged on their own, so that no batch reads bronze again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import BRONZE_COLUMNS, LANDING_LINE_SCHEMA
from ledgerloom.session import durable
from ledgerloom.sources.landing import parse_landing_lines
from ledgerloom.streaming.epochs import EpochLog, start_batches

log = logging.getLogger("ledgerloom")


def landing_line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class LandingToBronze:
    """Appends newly landed files to bronze, once each, skipping files bronze already has."""

    def __init__(self, spark: SparkSession, root: str, bronze: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = bronze.select(*BRONZE_COLUMNS)
        # Files bronze held when the stream was set up: one row per file, computed once.
        self.known_files = durable(bronze.select(F.col("source_file").alias("file_name")).distinct(), "known_files")
        self.rows = EpochLog(spark, root, "bronze_new")
        self.files = EpochLog(spark, root, "loaded_files", lambda names: names.groupBy("file_name").agg(F.max("epoch").alias("epoch")))

    def appended(self) -> DataFrame | None:
        df = self.rows.read()
        return None if df is None else df.select(*BRONZE_COLUMNS)

    def table(self) -> DataFrame:
        """Bronze after the stream: the stored rows plus every appended epoch."""
        new = self.appended()
        return self.bronze if new is None else self.bronze.unionByName(new)

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        fresh = batch.join(self.known_files, "file_name", "left_anti")
        loaded = self.files.read(before=epoch)
        if loaded is not None:
            fresh = fresh.join(loaded.select("file_name"), "file_name", "left_anti")
        self.rows.write(parse_landing_lines(fresh), epoch)
        self.files.write(batch.select("file_name").distinct(), epoch)
        log.info("landing stream: batch %d written", epoch)

    def start(self, stream: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        return start_batches(self.spark, self._handle, stream, checkpoint, available_now)
