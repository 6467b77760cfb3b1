"""Tables that change together, one version at a time.

A version is a small entry that names the folder of every table.  New tables go
to new folders, and the entry is written once all of them are complete, so a
reader sees either all tables of a version or all of the one before, and a write
that was stopped leaves nothing visible.  Folders of earlier versions stay until
the storage's own retention removes them, as readers may still use them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import write_table

log = logging.getLogger("ledgerloom")

_ENTRY = "version long, folders map<string, string>"


class TableVersions:
    """The named tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> tuple[int, dict[str, str]]:
        """Number of the newest complete version and the folder of each of its tables; (0, {}) before the first."""
        try:
            entries = self.spark.read.schema(_ENTRY).json(f"{self.root}/versions/*")
            newest = entries.orderBy(entries["version"].desc()).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            newest = None
        return (newest["version"], dict(newest["folders"])) if newest else (0, {})

    def table(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Table ``name`` of the newest version, or None if no version has it."""
        folder = self.latest()[1].get(name)
        if folder is None:
            return None
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(folder)

    def publish(self, tables: Mapping[str, DataFrame], *, version: int | None = None, partition_by: Sequence[str] = ()) -> dict[str, int]:
        """Write ``tables``, then switch readers to them; tables not named stay as they are.

        Returns the rows written per table.  Versions are numbered from 1 unless
        ``version`` gives a higher number than the last.  Two writers cannot
        publish the same number: the second one fails and changes nothing.
        """
        last, folders = self.latest()
        version = last + 1 if version is None else version
        if version <= last:
            raise ValueError(f"version {version} of {self.root} is not newer than {last}")
        rows = {}
        for name, table in tables.items():
            folders[name] = f"{self.root}/{name}/{uuid.uuid4().hex}"
            rows[name] = write_table(table, folders[name], stage=name, partition_by=partition_by)
        entry = self.spark.createDataFrame([(version, folders)], _ENTRY).coalesce(1)
        entry.write.mode("error").json(f"{self.root}/versions/{version:012d}")
        log.info("%s: version %d published with %s", self.root, version, ", ".join(tables))
        return rows
