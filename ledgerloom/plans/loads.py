"""Jobs that write tables: loading, upserting, compacting and exporting.

Each job writes into a new folder under the session's shared checkpoint
directory (never over a table it reads) and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

import itertools
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.operators.cleaning import clean_transactions as clean
from ledgerloom.operators.cleaning import rejected_rows
from ledgerloom.operators.serving import (
    backfill_range,
    clustered_layout,
    observe_null_keys,
    reject_null_keys,
    upsert_totals_clustered,
    upsert_transactions,
)
from ledgerloom.operators.silver import compact_silver as compact
from ledgerloom.operators.silver import stamp_run
from ledgerloom.operators.totals import daily_totals, daily_totals_between, sum_daily
from ledgerloom.plans.flow import BatchFlow, StopRequested
from ledgerloom.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, RAW_COLUMNS, SILVER_SCHEMA, TOTALS_COLUMNS, TOTALS_KEY
from ledgerloom.session import durable, scratch_path
from ledgerloom.sources import landing
from ledgerloom.sources.tables import (
    KEY_PROPERTY,
    append_checked,
    create_serving_tables,
    read_table,
    table_path,
    table_property,
    write_table,
)
from ledgerloom.sources.versions import TableVersions

log = logging.getLogger("ledgerloom")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def build_daily_totals(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """The totals job: dedup, filter, parse, sum; append this run's totals to silver.

    Returns the totals this run appended, whatever silver held before.
    """
    silver_path = silver_path or scratch_path(spark, "silver")
    run = durable(stamp_run(daily_totals(_t(spark, data_dir, "txn_bronze"))), "daily-totals")
    n = append_checked(run, silver_path, SILVER_SCHEMA, stage="daily_totals", reads=[table_path(data_dir, "txn_bronze")])
    log.info("daily totals: %d totals appended to %s", n, silver_path)
    return run.select(*TOTALS_COLUMNS)


def append_totals_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after appending one run's totals, with a schema check and no key check."""
    target = scratch_path(spark, "silver")
    write_table(_t(spark, data_dir, "silver_totals"), target, stage="silver_seed")
    run = stamp_run(daily_totals(_t(spark, data_dir, "txn_bronze")))
    append_checked(run, target, SILVER_SCHEMA, stage="silver_append")
    return read_table(spark, target)


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rewritten to one row per customer and day, in a new location."""
    target = scratch_path(spark, "silver_compacted")
    write_table(compact(_t(spark, data_dir, "silver_totals")), target, stage="compact_silver")
    return read_table(spark, target)


def ingest_landing_to_bronze(spark: SparkSession, data_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Parse every landing file with the fixed schema and overwrite bronze with all of it, uncleaned."""
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    write_table(landing.parse_landing_lines(_t(spark, data_dir, "landing_lines")), bronze_path, stage="bronze",
                reads=[table_path(data_dir, "landing_lines")])
    return read_table(spark, bronze_path).select(*BRONZE_COLUMNS)


def ingest_landing_folder(spark: SparkSession, folder: str, bronze_path: str) -> DataFrame:
    """Read every landing CSV file under ``folder`` and overwrite the bronze table with all of it, uncleaned."""
    write_table(landing.read_landing_folder(spark, folder), bronze_path, stage="bronze", reads=[folder])
    return read_table(spark, bronze_path).select(*BRONZE_COLUMNS)


def load_raw_serving(spark: SparkSession, data_dir: str, *, drop_null_keys: bool = False) -> DataFrame:
    """Upsert all raw rows into the serving table keyed on transaction_id.

    A NULL ID fails the load before anything is written, unless
    ``drop_null_keys`` asks to leave such rows out and count them.
    """
    if not drop_null_keys:
        reject_null_keys(_t(spark, data_dir, "txn_bronze"), ["transaction_id"])
    target = scratch_path(spark, "served_txns")
    incoming, nulls = observe_null_keys(_t(spark, data_dir, "txn_bronze"), ["transaction_id"])
    sent = Observation(f"raw-rows-sent-{uuid.uuid4().hex[:8]}")
    incoming = incoming.observe(sent, F.count(F.lit(1)).alias("rows"))
    stored = write_table(upsert_transactions(_t(spark, data_dir, "served_txns"), incoming), target, stage="raw_serving")
    n_null = int(nulls.get["null_keys"])
    log.info("raw serving: %d rows sent, %d NULL-ID rows dropped, %d keys stored", sent.get["rows"], n_null, stored)
    return read_table(spark, target).select(*RAW_COLUMNS)


def load_totals_serving(spark: SparkSession, data_dir: str, *, drop_null_keys: bool = False) -> DataFrame:
    """Upsert silver into the serving totals keyed on (customer, day), stored clustered by customer.

    A silver row with a NULL day fails the load before anything is written,
    unless ``drop_null_keys`` asks to leave such rows out and count them.
    """
    if not drop_null_keys:
        reject_null_keys(_t(spark, data_dir, "silver_totals"), TOTALS_KEY)
    target = scratch_path(spark, "served_totals")
    incoming, nulls = observe_null_keys(_t(spark, data_dir, "silver_totals"), TOTALS_KEY)
    sent = Observation(f"totals-rows-sent-{uuid.uuid4().hex[:8]}")
    incoming = incoming.observe(sent, F.count(F.lit(1)).alias("rows"))
    table = upsert_totals_clustered(_t(spark, data_dir, "served_totals"), incoming)
    stored = write_table(table, target, stage="totals_serving")
    n_null = int(nulls.get["null_keys"])
    log.info("totals serving: %d rows sent, %d NULL-day rows dropped, %d keys stored", sent.get["rows"], n_null, stored)
    return read_table(spark, target).select(*TOTALS_COLUMNS)


def load_identified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw serving load for data known to hold rows without an ID: they are left out and counted."""
    return load_raw_serving(spark, data_dir, drop_null_keys=True)


def load_dated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals serving load for silver known to hold rows without a day: they are left out and counted."""
    return load_totals_serving(spark, data_dir, drop_null_keys=True)


def clustered_totals_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving totals rewritten with each customer's rows in one file, newest day first."""
    target = scratch_path(spark, "served_totals_clustered")
    write_table(clustered_layout(_t(spark, data_dir, "served_totals").select(*TOTALS_COLUMNS)), target, stage="layout")
    return read_table(spark, target)


def set_up_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the serving tables, fill them, and declare them again; returns their columns as the catalog shows them.

    The namespace is ``dev``, or the first of ``dev_2``, ``dev_3``, ... that the
    catalog does not have yet, so that no table in use is filled a second time.
    """
    namespace = next(n for n in ("dev" if i == 1 else f"dev_{i}" for i in itertools.count(1)) if not spark.catalog.databaseExists(n))
    location = scratch_path(spark, namespace)
    names = create_serving_tables(spark, namespace, location)
    for name, rows in zip(names, (_t(spark, data_dir, "served_txns"), clustered_layout(_t(spark, data_dir, "served_totals")))):
        rows.select(*spark.table(name).columns).write.insertInto(name)
    create_serving_tables(spark, namespace, location)
    shown = []
    for name in names:
        key = table_property(spark, name, KEY_PROPERTY).split(",")
        n_rows = spark.table(name).count()
        for position, column in enumerate(spark.catalog.listColumns(name), 1):
            place = key.index(column.name) + 1 if column.name in key else None
            shown.append((name.split(".")[-1], position, column.name, column.dataType, place, n_rows))
    return spark.createDataFrame(shown, "table_name string, position int, column_name string, data_type string, key_position int, n_rows long")


def backfill_totals_range(
    spark: SparkSession, data_dir: str, start: str = "2024-11-01", end: str = "2024-11-30"
) -> DataFrame:
    """Recompute totals from bronze and replace exactly the days in [start, end] in the serving totals."""
    target = scratch_path(spark, "served_totals_backfill")
    fresh = daily_totals_between(_t(spark, data_dir, "txn_bronze"), start, end)
    table = backfill_range(_t(spark, data_dir, "served_totals"), fresh, start, end)
    write_table(clustered_layout(table), target, stage="backfill")
    return read_table(spark, target).select(*TOTALS_COLUMNS)


def incremental_daily_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append newly landed files to bronze and recompute only the customer-days they touch.

    The stored tables are ``bronze`` and ``silver`` under ``root``; a first run
    copies them from ``data_dir``, later ones add to them.  Only IDs that have a
    row on a touched customer-day can change a touched total, so deduplication
    runs over those IDs' rows alone.
    """
    root = root or scratch_path(spark, "incremental")
    stored = TableVersions(spark, root)
    if stored.table("silver") is None:
        write_table(_t(spark, data_dir, "txn_bronze").select(*BRONZE_COLUMNS), f"{root}/bronze", stage="bronze")
        stored.publish({"silver": _t(spark, data_dir, "silver_totals")})
    bronze = read_table(spark, f"{root}/bronze")
    new_rows = durable(landing.parse_landing_lines(landing.new_landing_lines(_t(spark, data_dir, "landing_lines"), bronze)), "landed")
    append_checked(new_rows.select(*BRONZE_COLUMNS), f"{root}/bronze", BRONZE_SCHEMA, stage="bronze_append")
    all_rows = read_table(spark, f"{root}/bronze")

    touched = (
        new_rows.where(F.col("customer_id").isNotNull())
        .select("customer_id", parse_mixed_date("transaction_date").alias("transaction_date"))
        .distinct()
    )
    touched = durable(touched, "touched-days")
    keyed = all_rows.withColumn("_day", parse_mixed_date("transaction_date"))
    on_touched = keyed.join(
        touched,
        (keyed["customer_id"] == touched["customer_id"]) & keyed["_day"].eqNullSafe(touched["transaction_date"]),
        "left_semi",
    )
    ids = on_touched.select("transaction_id").distinct()
    candidates = all_rows.join(ids, all_rows["transaction_id"].eqNullSafe(ids["transaction_id"]), "left_semi")
    fresh = sum_daily(clean(candidates))
    result = fresh.join(
        touched,
        (fresh["customer_id"] == touched["customer_id"]) & fresh["transaction_date"].eqNullSafe(touched["transaction_date"]),
        "left_semi",
    )
    silver = stored.table("silver")
    result = durable(result, "touched-totals")
    # A touched day that has lost its last clean row has no new total, and its old one must go too.
    kept = silver.join(
        touched,
        (silver["customer_id"] == touched["customer_id"]) & silver["transaction_date"].eqNullSafe(touched["transaction_date"]),
        "left_anti",
    )
    stored.publish({"silver": kept.unionByName(stamp_run(result))})
    return result.select(*TOTALS_COLUMNS)


def _flow_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "landing_lines": _t(spark, data_dir, "landing_lines"),
        "served_txns": _t(spark, data_dir, "served_txns").select(*RAW_COLUMNS),
        "served_totals": _t(spark, data_dir, "served_totals").select(*TOTALS_COLUMNS),
    }


def run_etl_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land to bronze, serve raw rows, build silver, serve totals; returns the serving totals."""
    flow = BatchFlow(spark, root or scratch_path(spark, "flow"))
    flow.run(_flow_inputs(spark, data_dir))
    return flow.serving_totals()


def resume_etl_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "raw_serving") -> DataFrame:
    """Run the flow, stop it after ``stop_after``, start it again: same tables as one clean run."""
    root = scratch_path(spark, "flow")
    inputs = _flow_inputs(spark, data_dir)
    try:
        BatchFlow(spark, root).run(inputs, stop_after=stop_after)
    except StopRequested as stop:
        log.info("flow %s: %s; restarting", root, stop)
    flow = BatchFlow(spark, root)
    flow.run(inputs)
    return flow.serving_totals()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows handled by each stage of the flow, counted while the stages wrote."""
    flow = BatchFlow(spark, scratch_path(spark, "flow"))
    flow.run(_flow_inputs(spark, data_dir))
    return flow.stage_counts()


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw row cleaning drops, with its reason, to a quarantine table."""
    target = scratch_path(spark, "quarantine_rows")
    write_table(rejected_rows(_t(spark, data_dir, "txn_bronze")), target, stage="quarantine_rows")
    return read_table(spark, target).select("source_file", "row_idx", *RAW_COLUMNS, "reason")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing lines that the permissive parse would silently change, with the reason."""
    target = scratch_path(spark, "quarantine_lines")
    write_table(landing.quarantine_malformed_lines(_t(spark, data_dir, "landing_lines")), target, stage="quarantine_lines")
    return read_table(spark, target)


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: header, line counts, damaged lines and whether it is already in bronze."""
    return landing.validate_landing_files(_t(spark, data_dir, "landing_lines"), _t(spark, data_dir, "txn_bronze"))


def export_landing_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write bronze back out as one headed CSV per batch file and read the files back."""
    folder = folder or scratch_path(spark, "landing")
    landing.write_landing_batches(_t(spark, data_dir, "txn_bronze"), folder)
    back = landing.read_exported_batches(spark, folder)
    return back.select("source_file", "row_idx", *RAW_COLUMNS)
