"""Erase a customer from every stored table, or make all customers unrecognisable in a copy.

Landing files and stream logs are cleaned with the tables built from them, so
that no later rebuild or fold brings the customer back.  All tables are written
anew as one version, and readers switch to it once every table is complete.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.customers import pseudonym
from ledgerloom.schemas import BRONZE_COLUMNS, LANDING_HEADER
from ledgerloom.session import scratch_path
from ledgerloom.sources.landing import second_field
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.versions import TableVersions

CUSTOMER_TABLES = [
    "landing_lines", "txn_bronze", "served_txns", "serving_log", "totals_log", "silver_totals", "served_totals", "history_requests",
]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_customer(customer_id: Column, customer: str) -> Column:
    """True where ``customer_id`` names ``customer`` apart from surrounding spaces and the case of ASCII letters."""
    plain = lambda text: F.translate(F.trim(text), _UPPER, _UPPER.lower())
    return F.coalesce(plain(customer_id) == plain(F.lit(customer)), F.lit(False))


def without_customer(table: DataFrame, customer: str, seen: Observation | None = None) -> DataFrame:
    """``table`` without the customer's rows; ``seen`` counts ``rows`` and ``matched`` while it is written.

    Landing lines carry the customer in their second field.  Loading skips the
    first line of every file, so where that line is the customer's, the standard
    header takes its place and the next line stays data.
    """
    is_landing = "line" in table.columns
    match = is_customer(second_field(F.col("line")) if is_landing else F.col("customer_id"), customer)
    if seen is not None:
        table = table.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(match).alias("matched"))
    if not is_landing:
        return table.where(~match)
    is_first = F.col("line_no") == 1
    return table.withColumn("_match", match).where(~F.col("_match") | is_first).withColumn(
        "line", F.when(F.col("_match"), F.lit(LANDING_HEADER)).otherwise(F.col("line"))).drop("_match")


def pseudonymized_copy(spark: SparkSession, data_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Copy the raw, silver and serving tables with pseudonyms for customers; returns the raw copy.

    The same ``secret`` gives the same pseudonyms in a later copy.  Without one
    a new secret is drawn and forgotten.  It is never stored with the copies.
    """
    secret = secret or secrets.token_hex(32)
    versions = TableVersions(spark, root or scratch_path(spark, "pseudonymized"))
    versions.publish({name: read_table(spark, table_path(data_dir, name)).withColumn("customer_id", pseudonym(F.col("customer_id"), secret))
                      for name in ("txn_bronze", "served_txns", "silver_totals", "served_totals")})
    return versions.table("txn_bronze").select(*BRONZE_COLUMNS)


def erase_customer(spark: SparkSession, data_dir: str, customer: str = "C10042", root: str | None = None) -> DataFrame:
    """Write all tables that know customers anew without ``customer``; returns the row counts of each."""
    versions = TableVersions(spark, root or scratch_path(spark, "erased"))
    seen = {name: Observation(f"{name}-{uuid.uuid4().hex[:8]}") for name in CUSTOMER_TABLES}
    versions.publish({name: without_customer(read_table(spark, table_path(data_dir, name)), customer, seen[name]) for name in CUSTOMER_TABLES})
    folders = versions.latest()[1]
    counts = [(name, seen[name].get["rows"], seen[name].get["matched"], spark.read.parquet(folders[name]).count()) for name in CUSTOMER_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_before long, n_matched long, n_after long")
