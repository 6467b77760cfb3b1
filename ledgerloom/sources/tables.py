"""Tables on a file system: read, overwrite, append with a schema check.

Tables default to Parquet; any format Spark can load by name (for example
``delta`` where its jars are present) can be passed instead.  A write must not
go to a path that the written DataFrame is reading: on plain Parquet that
fails and destroys the data.  Jobs name the tables they read, and new versions
of a table go to a new path.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.schemas import RAW_SCHEMA, TOTALS_KEY, TOTALS_SCHEMA, TXN_KEY

log = logging.getLogger("ledgerloom")


class SchemaMismatch(ValueError):
    """Raised when rows to be appended do not have the table's column names and types."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet dataset in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def try_read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _check_target(path: str, reads: Iterable[str]) -> None:
    """Raise ValueError if ``path`` is, lies in or holds one of the paths in ``reads``."""
    bare = lambda p: re.sub(r"^file:/+", "/", p).rstrip("/") + "/"
    for source in reads:
        if bare(source).startswith(bare(path)) or bare(path).startswith(bare(source)):
            raise ValueError(f"refusing to write {path}: the rows being written are read from {source}")


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Raise SchemaMismatch unless names and types match ``expected`` in order (nullability ignored)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"columns {got} do not match the table's {want}")


def write_table(
    df: DataFrame,
    path: str | None = None,
    *,
    mode: str = "overwrite",
    fmt: str = "parquet",
    stage: str | None = None,
    partition_by: Iterable[str] = (),
    options: Mapping[str, str] | None = None,
    reads: Iterable[str] = (),
) -> int:
    """Write ``df`` and return the number of rows written, counted during the write.

    ``options`` go to the format's writer; a format that finds its table by
    options alone (a keyed store's namespace and table) needs no ``path``.
    ``reads`` names the tables that ``df`` is computed from: writing over one
    of them is refused.
    """
    if path is not None:
        _check_target(path, reads)
    obs = Observation(f"{stage or 'write'}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).options(**(options or {})).mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
    rows = int(obs.get["rows"])
    log.info("%s: wrote %d rows to %s", stage or "write", rows, path or fmt)
    return rows


def append_checked(df: DataFrame, path: str, expected: StructType, *, fmt: str = "parquet", stage: str | None = None,
                   reads: Iterable[str] = ()) -> int:
    """Append to the table at ``path`` after checking ``df`` against its schema (or ``expected`` if absent)."""
    existing = try_read_table(df.sparkSession, path, fmt)
    check_schema(df, existing.schema if existing is not None else expected)
    return write_table(df, path, mode="append", fmt=fmt, stage=stage, reads=reads)


class KeyedTable(NamedTuple):
    """Declaration of a keyed table: its columns, its key, and the order of rows that share the key's first column."""

    columns: StructType
    key: list[str]
    order: str = ""


SERVING_TABLES = {
    "customer_transactions": KeyedTable(RAW_SCHEMA, TXN_KEY),
    "daily_customer_totals": KeyedTable(TOTALS_SCHEMA, TOTALS_KEY, "transaction_date DESC"),
}
# Table properties that hold the key, comma-separated, and the order.
KEY_PROPERTY = "ledgerloom.key"
ORDER_PROPERTY = "ledgerloom.order"


def create_serving_tables(spark: SparkSession, namespace: str = "dev", location: str | None = None,
                          fmt: str = "parquet") -> list[str]:
    """Declare the serving namespace and both serving tables where they are missing; existing ones keep their rows.

    Formats without keys of their own cannot enforce one, so the key and the
    order are stored as table properties for the jobs that load and read the
    table.  A table that exists with other columns is an error.
    """
    where = f" LOCATION '{location.rstrip('/')}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    names = []
    for table, declared in SERVING_TABLES.items():
        name = f"{namespace}.{table}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared.columns)
        noted = {KEY_PROPERTY: ",".join(declared.key), ORDER_PROPERTY: declared.order}
        properties = ", ".join(f"'{k}' = '{v}'" for k, v in noted.items() if v)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} TBLPROPERTIES ({properties})")
        check_schema(spark.table(name), declared.columns)
        names.append(name)
    return names


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property stored with a catalog table, or None if it has none of that name."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key)
