"""A seeded, distributed generator of transaction batches, clean and dirtied.

Each row is a function of the seed, its batch and its number: draws are hashes
of these, so the output is the same for any number of partitions.  A batch draws
its customers from its own pool; amounts are uniform in 5.00-500.00, transaction
times in the 24 hours up to ``now``, and merchants come from the five names.

IDs start with a time within the last minute.  They are dealt rather than drawn:
the seed fixes an order of all IDs that the minute offers, and row number n gets
the n-th, so no ID occurs twice until the fault rules repeat some.
"""

from __future__ import annotations

import math
import random
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.ids import timestamp_id, wall_clock_digits
from ledgerloom.operators import faults
from ledgerloom.operators.sequence import number_rows
from ledgerloom.schemas import KNOWN_MERCHANTS, RAW_COLUMNS

POOL_SIZE = 50
_SUFFIXES = 900
# Microseconds of a minute times suffixes.
ID_SPACE = 60_000_000 * _SUFFIXES


def _draw(seed: int, field: str, *cols: Column) -> Column:
    """A non-negative 63-bit hash of the seed, a field name and the given columns."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *cols) % F.lit(1 << 62))


def _before(now: Column, micros: Column) -> Column:
    return now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))


def dealt_id(seed: int, now: Column, number: Column) -> Column:
    """The ID of row ``number``; different rows have different IDs, and more rows than IDs are an error."""
    draw = random.Random(f"transaction ids {seed}")
    step = next(s for s in iter(lambda: draw.randrange(ID_SPACE), None) if math.gcd(s, ID_SPACE) == 1)
    # Steps that share no factor with the number of IDs visit every ID once.
    place = (number.cast("decimal(18,0)") * F.lit(step).cast("decimal(11,0)") + draw.randrange(ID_SPACE)) % F.lit(ID_SPACE).cast("decimal(11,0)")
    place = F.when(number < ID_SPACE, place.cast("long")).otherwise(F.raise_error(F.lit(f"a minute has {ID_SPACE} transaction IDs")).cast("long"))
    return timestamp_id(_before(now, F.floor(place / _SUFFIXES)), F.lit(100) + place % _SUFFIXES)


def _wall_clock(at: datetime | str) -> Column:
    return F.lit(str(at)).cast("timestamp_ntz")


def _transactions(rows: DataFrame, keep: list[str], seed: int, pool_size: int, now: datetime) -> DataFrame:
    """Clean transactions for ``rows``, which have a ``_batch``, a ``_row`` in it and a ``_number`` over all."""
    batch, row = F.col("_batch"), F.col("_row")
    slot = _draw(seed, "slot", batch, row) % pool_size
    cents = F.lit(500) + _draw(seed, "amount", batch, row) % 49501
    merchants = F.array(*[F.lit(m) for m in KNOWN_MERCHANTS])
    # Whole seconds, so that none falls out of the 24 hours when its text drops the rest.
    age = _draw(seed, "age", batch, row) % 86_400
    return rows.select(
        *keep,
        dealt_id(seed, _wall_clock(now), F.col("_number")).alias("transaction_id"),
        F.concat(F.lit("C"), F.lit(10000) + _draw(seed, "pool", batch, slot) % 90000).alias("customer_id"),
        (cents.cast("decimal(9,2)") / 100).cast("decimal(9,2)").alias("amount"),
        _before(_wall_clock(now.replace(microsecond=0)), age * 1_000_000).alias("transaction_time"),
        F.element_at(merchants, (_draw(seed, "merchant", batch, row) % len(KNOWN_MERCHANTS) + 1).cast("int")).alias("merchant"),
    )


def generate_transactions(
    spark: SparkSession,
    n_batches: int = 5,
    rows_per_batch: int = 400,
    pool_size: int = POOL_SIZE,
    seed: int = 0,
    now: str = "2025-12-29 14:02:16",
    partitions: int | None = None,
) -> DataFrame:
    """Clean transactions: batch_id, row_idx, transaction_id, customer_id, amount, transaction_time, merchant."""
    total = n_batches * rows_per_batch
    rows = spark.range(0, total, 1, partitions) if partitions else spark.range(0, total)
    rows = rows.select(F.floor(F.col("id") / rows_per_batch).alias("batch_id"), (F.col("id") % rows_per_batch).alias("row_idx"), "id")
    keyed = rows.withColumns({"_batch": F.col("batch_id"), "_row": F.col("row_idx"), "_number": F.col("id")})
    return _transactions(keyed, ["batch_id", "row_idx"], seed, pool_size, datetime.fromisoformat(now))


def generate_like(bronze: DataFrame, *, seed: int = 0, pool_size: int = POOL_SIZE) -> DataFrame:
    """Clean batches of the names and sizes that ``bronze`` has, as raw rows created when its last file landed.

    One row per distinct (source_file, row_idx); no other value is taken over.
    """
    now = bronze.agg(F.max("landed_at").alias("now")).first()["now"] or datetime.min  # any time will do without rows
    rows = number_rows(bronze.select("source_file", "row_idx").distinct(), ["source_file", "row_idx"], name="_number", start=0)
    keyed = rows.withColumns({"_batch": F.col("source_file"), "_row": F.col("row_idx")})
    clean = _transactions(keyed, ["source_file", "row_idx"], seed, pool_size, now)
    return clean.withColumn("amount", F.col("amount").cast("double")).withColumn(
        "transaction_date", faults.iso_time_text("transaction_time")).select("source_file", "row_idx", *RAW_COLUMNS)


def dirty_batches(
    clean: DataFrame,
    *,
    seed: int = 0,
    now: str = "2025-12-29 14:02:16",
    rows_per_batch: int = 400,
    null_every: int = 30,
    merchant_mode: str = "pool",
) -> DataFrame:
    """Raw rows as the landing batches hold them, every fault rule stacked on the generated rows.

    Adds ``source_file``, named from the batch's creation time as landing files are.
    """
    i = F.col("row_idx")
    t0 = _wall_clock(now)
    previous_id = dealt_id(seed, t0, F.greatest(F.col("batch_id") * rows_per_batch + i - 1, F.lit(0)))
    if merchant_mode == "pool":
        merchant = faults.pooled_invalid_merchants(
            40, seed, index=i, row_key=F.col("batch_id") * rows_per_batch + i, merchant=F.col("merchant")
        )
    else:
        merchant = F.when(faults._hit(40, index=i), F.lit(faults.INVALID_MERCHANT)).otherwise(F.col("merchant"))
    amount = faults.outlier_amounts(amount=faults.negative_amounts(amount=F.col("amount"), index=i), index=i)
    # Files are written after their rows were made, a second apart.
    batch_start = t0 + F.make_dt_interval(secs=F.col("batch_id").cast("decimal(18,6)"))
    return clean.select(
        F.concat(F.lit("transactions_batch_"), F.regexp_replace(wall_clock_digits(batch_start), "^(.{8})(.{6})", "$1_$2_"), F.lit(".csv"))
        .alias("source_file"),
        "batch_id",
        "row_idx",
        F.when(faults._hit(50, skip_first=True, index=i), previous_id).otherwise(F.col("transaction_id"))
        .alias("transaction_id"),
        faults.null_customers(null_every, customer=F.col("customer_id"), index=i).alias("customer_id"),
        amount.cast("double").alias("amount"),
        faults.mixed_timestamps(ts="transaction_time", index=i).alias("transaction_date"),
        merchant.alias("merchant"),
    )
