"""Keeping the serving tables current while raw rows stream in.

Raw serving: every micro-batch logs, per ID, its last-arriving row with the
arrival key; the serving table is the stored rows merged with the log, the
greatest arrival key winning, so replaying or reordering batches cannot
change it.  NULL-ID rows are dropped and counted.

Daily totals: a transaction counts once, with its first-arriving copy, and
a later copy never replaces it.  Totals are sums of kept rows, which never
change, so summing per-key deltas is exact: late rows simply add to old
days, with no watermark and nothing dropped.  Each batch reads only the
partitions of seen IDs and deltas that its own rows can touch.

Both streams fold the logs of earlier batches now and then, so neither a batch
nor a reader goes through all batches since the stream began.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.functions.money import round_money
from ledgerloom.operators.arrival import pick_by_arrival
from ledgerloom.operators.cleaning import is_valid
from ledgerloom.operators.serving import upsert
from ledgerloom.schemas import ARRIVAL_COLUMNS, BRONZE_SCHEMA, RAW_COLUMNS, TOTALS_COLUMNS, TOTALS_KEY, VALUE_COLUMNS
from ledgerloom.operators.totals import CLEAN_CTE
from ledgerloom.streaming.epochs import FOLD_EVERY, EpochLog, start_batches

log = logging.getLogger("ledgerloom")

# The keys of a batch are sent to every task up to this number; those of a larger batch are matched by a shuffle.
BROADCAST_KEYS = 4_000_000


def bronze_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows from a folder of bronze Parquet files, oldest file first."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


@contextmanager
def _picked(rows: DataFrame, *, last: bool = False) -> Iterator[DataFrame]:
    """One of a batch's ``rows`` per ID, the first or last to arrive, for use inside the ``with`` block.

    Most IDs occur once in a batch, so only rows whose ID has the same hash as another row's are moved and compared.
    """
    key = F.hash("transaction_id")
    repeated = rows.groupBy(key.alias("_hash")).count().where("count > 1").select("_hash").persist()
    try:
        if repeated.count() > BROADCAST_KEYS:
            yield pick_by_arrival(rows, last=last)
        else:
            single, several = (rows.join(F.broadcast(repeated), key == repeated["_hash"], how) for how in ("left_anti", "left_semi"))
            yield single.unionByName(pick_by_arrival(several, last=last))
    finally:
        repeated.unpersist()


class RawServingStream:
    """Upserts streamed raw rows into the serving table keyed on transaction_id."""

    def __init__(self, spark: SparkSession, root: str, served: DataFrame, *, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.served = served.select(*RAW_COLUMNS)
        self.rows = EpochLog(spark, root, "txn_log", lambda rows: pick_by_arrival(rows, last=True), fold_every=fold_every)
        self.dropped = EpochLog(spark, root, "dropped", lambda counts: counts.agg(
            F.sum("null_ids").alias("null_ids"), F.max("epoch").alias("epoch")), fold_every=fold_every)

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("transaction_id").isNotNull()).select("transaction_id", *ARRIVAL_COLUMNS, *VALUE_COLUMNS)
        with _picked(rows, last=True) as last:
            self.rows.write(last, epoch)
        n = batch.where(F.col("transaction_id").isNull()).count()
        self.dropped.write(self.spark.createDataFrame([(n,)], "null_ids long"), epoch)
        log.info("raw serving stream: batch %d, %d rows with a NULL ID dropped", epoch, n)

    def start(self, stream: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        return start_batches(self.spark, self._handle, stream, checkpoint, available_now)

    def null_ids_dropped(self) -> int:
        """NULL-ID rows dropped over all committed batches."""
        counts = self.dropped.read()
        return 0 if counts is None else int(counts.agg(F.sum("null_ids")).first()[0] or 0)

    def table(self) -> DataFrame:
        """The serving table: stored rows merged with every logged batch."""
        log_rows = self.rows.read()
        if log_rows is None:
            return self.served
        # The log has an ID once per batch at most.
        return upsert(self.served, log_rows, ["transaction_id"], VALUE_COLUMNS, ARRIVAL_COLUMNS, few_copies=True).select(*RAW_COLUMNS)


_FIRST_COPY_COLUMNS = ["transaction_id", *ARRIVAL_COLUMNS, "customer_id", "amount", "transaction_date"]
_ID_KEY = ["_id_day", "_id_key", "_id_null"]
_COPY = "arrival struct<landed_at: timestamp_ntz, source_file: string, row_idx: int>, customer_id string, amount double, day date, valid boolean"
# ``replaced`` is the copy that a batch took a row in place of.
_KEPT_SCHEMA = f"_id_key string, _id_null boolean, {_COPY}, replaced struct<{_COPY}>, epoch long, _id_day string"
_COPY_COLUMNS = ["arrival", "customer_id", "amount", "day", "valid"]
_DELTAS_SCHEMA = (
    "customer_id string, transaction_date date, amount_sum double, nan_rows long, n_rows long, epoch long, _day string"
)
# Days from 1970 to 2099 have a partition each and everything else shares one, so there are at most 48,361.
_CALENDAR_DAY = r"\A(?:19[7-9]|20[0-9])[0-9](?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"


def _day_partition(digits: Column) -> Column:
    """The partition of a text that starts with a day as ``yyyyMMdd``."""
    # A letter in front keeps the value non-numeric, so it reads back as written.
    return F.when(digits.rlike(_CALENDAR_DAY), F.concat(F.lit("d"), F.substring(digits, 1, 8))).otherwise("other")


def _id_key(df: DataFrame) -> DataFrame:
    """Key columns for IDs: the partition of their creation day, the text, and whether it is NULL."""
    tid = F.col("transaction_id")
    return df.withColumn("_id_day", _day_partition(tid)).withColumn(
        "_id_key", F.coalesce(tid, F.lit(""))
    ).withColumn("_id_null", tid.isNull())


def _partition_filter(df: DataFrame, batch_values: DataFrame, column: str) -> DataFrame:
    """Restrict ``df`` to the partitions whose ``column`` value occurs in ``batch_values``."""
    return df.where(F.col(column).isin([r[0] for r in batch_values.select(column).distinct().collect()]))


def _with_keys_of(df: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``batch``, and the few others whose key has the same hash.

    Earlier rows are many and a batch is small, so it is the batch's keys that move.
    """
    keys = batch.select(F.xxhash64(*key).alias("_hash"))
    if batch.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, F.xxhash64(*[df[c] for c in key]) == keys["_hash"], "left_semi")


def _latest_kept(rows: DataFrame) -> DataFrame:
    """The copy last kept of every ID."""
    return rows.groupBy(*_ID_KEY).agg(F.max(F.struct("epoch", *_COPY_COLUMNS)).alias("_last")).select(*_ID_KEY, "_last.*")


def _summed_deltas(rows: DataFrame) -> DataFrame:
    """One change per customer and day."""
    return rows.groupBy(*TOTALS_KEY, "_day").agg(
        *[F.sum(c).alias(c) for c in ("amount_sum", "nan_rows", "n_rows")], F.max("epoch").alias("epoch"))


def _latest_totals(rows: DataFrame) -> DataFrame:
    """The total last logged for every customer and day."""
    return rows.groupBy(*TOTALS_KEY).agg(F.max(F.struct("epoch", "daily_total", "n_rows")).alias("_last")).select(*TOTALS_KEY, "_last.*")


class DailyTotalsStream:
    """Keeps serving daily totals current from streamed raw rows.

    A transaction counts once, with its first-arriving copy by (landed_at,
    source_file, row_idx), whatever order the files are delivered in.  Each
    micro-batch picks its own first copy of every ID and compares it with
    the copy kept so far: a new ID is kept; a copy that arrived earlier than
    the kept one replaces it, taking the old copy's contribution back out of
    its day; any other copy is ignored.

    Kept copies are stored partitioned by the ID's creation day (an ID starts
    with the time it was created, so its copies share a partition; IDs that
    do not start with a day share one too), and a batch reads only the
    partitions that its own IDs fall into.  Per-key changes (finite sum, NaN rows, rows) are stored by
    day, and each batch logs the new totals of the keys it touched: late
    rows change old days, with no watermark and nothing dropped.
    """

    def __init__(self, spark: SparkSession, root: str, served_totals: DataFrame, *, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.served_totals = served_totals.select(*TOTALS_COLUMNS)
        self.kept = EpochLog(spark, root, "kept", _latest_kept, schema=_KEPT_SCHEMA, partition_by=["_id_day"], fold_every=fold_every)
        self.deltas = EpochLog(spark, root, "deltas", _summed_deltas, schema=_DELTAS_SCHEMA, partition_by=["_day"], fold_every=fold_every)
        self.totals = EpochLog(spark, root, "totals_log", _latest_totals, fold_every=fold_every)

    def _candidates(self, first: DataFrame) -> DataFrame:
        return _id_key(first).select(
            *_ID_KEY,
            F.struct(*ARRIVAL_COLUMNS).alias("arrival"),
            "customer_id",
            "amount",
            parse_mixed_date("transaction_date").alias("day"),
            is_valid().alias("valid"),
        )

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        with _picked(batch.select(*_FIRST_COPY_COLUMNS)) as first:
            cand = self._candidates(first)
            kept = self.kept.read(before=epoch)
            if kept is None:
                changes = cand.withColumn("replaced", F.lit(None).cast(f"struct<{_COPY}>"))
            else:
                ids = _id_key(batch.select("transaction_id"))
                latest = _latest_kept(_with_keys_of(_partition_filter(kept, ids, "_id_day"), ids, _ID_KEY))
                latest = latest.select(*_ID_KEY, F.struct(*_COPY_COLUMNS).alias("replaced"))
                changes = cand.join(latest, _ID_KEY, "left").where(F.col("replaced").isNull() | (F.col("arrival") < F.col("replaced.arrival")))
            self.kept.write(changes, epoch)
        changes = self.kept.written(epoch)

        def contribution(row: str | None, sign: int) -> DataFrame:
            """Per-row change to a day: the taken copy adds (sign 1), the replaced one is taken back (-1)."""
            def c(name: str):
                return F.col(f"{row}.{name}") if row else F.col(name)

            present = F.col(row).isNotNull() & c("valid") if row else c("valid")
            nan = F.isnan(c("amount"))
            return changes.where(present).select(
                c("customer_id").alias("customer_id"),
                c("day").alias("transaction_date"),
                F.when(nan, F.lit(0.0)).otherwise(c("amount") * sign).alias("amount_sum"),
                F.when(nan, F.lit(sign)).otherwise(F.lit(0)).alias("nan_rows"),
                F.lit(sign).alias("n_rows"),
            )

        deltas = (
            contribution(None, 1)
            .unionByName(contribution("replaced", -1))
            .groupBy(*TOTALS_KEY)
            .agg(F.sum("amount_sum").alias("amount_sum"), F.sum("nan_rows").alias("nan_rows"),
                 F.sum("n_rows").alias("n_rows"))
        )
        deltas = deltas.withColumn("_day", _day_partition(F.date_format("transaction_date", "yyyyMMdd")))
        self.deltas.write(deltas, epoch)

        touched = self.deltas.written(epoch).select(*TOTALS_KEY, "_day")
        history = _partition_filter(self.deltas.read(before=epoch + 1), touched, "_day")
        # A total that comes along because its key has the same hash is complete as well.
        totals = (
            _with_keys_of(history, touched, TOTALS_KEY)
            .groupBy(*TOTALS_KEY)
            .agg(F.sum("amount_sum").alias("_s"), F.sum("nan_rows").alias("_nan"), F.sum("n_rows").alias("n_rows"))
            .select(
                *TOTALS_KEY,
                F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(round_money(F.col("_s"))).alias("daily_total"),
                "n_rows",
            )
        )
        self.totals.write(totals, epoch)
        log.info("daily totals stream: batch %d written", epoch)

    def start(self, stream: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        return start_batches(self.spark, self._handle, stream, checkpoint, available_now)

    def table(self) -> DataFrame:
        """Serving totals: stored totals with each key's newest streamed total (NULL days not stored).

        A key whose kept rows all moved to other keys has no streamed total
        and keeps (or lacks) its stored value.
        """
        updates = self.totals.read()
        if updates is None:
            return self.served_totals
        live = _latest_totals(updates.where(F.col("transaction_date").isNotNull())).where(F.col("n_rows") > 0)
        return upsert(self.served_totals, live, TOTALS_KEY, ["daily_total"], ["epoch"]).select(*TOTALS_COLUMNS)


# SQL cross-check (DuckDB): serving totals after all raw rows have streamed in.
STREAMED_TOTALS_SQL = f"""
WITH {CLEAN_CTE}, fresh AS (
  SELECT customer_id, transaction_date, round(sum(amount), 2) AS daily_total
  FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM fresh
UNION ALL
SELECT customer_id, transaction_date, daily_total FROM served_totals s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.customer_id = s.customer_id AND f.transaction_date = s.transaction_date)
"""
