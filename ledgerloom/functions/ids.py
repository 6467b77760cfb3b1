"""Time-sortable transaction IDs.

An ID is 23 digits: the creation time as ``yyyyMMddHHmmss`` plus six
microsecond digits, followed by a three-digit suffix in 100-999.  It encodes
when the row was created, not when the transaction happened.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^[0-9]{23}\z"


def wall_clock_digits(at: Column) -> Column:
    """``at`` as 20 digits, year to microsecond, read off its own clock whatever the session's time zone."""
    micros = (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")
    parts = [(F.year(at), 4), (F.month(at), 2), (F.dayofmonth(at), 2), (F.date_part(F.lit("HOUR"), at), 2),
             (F.date_part(F.lit("MINUTE"), at), 2), (micros, 8)]
    return F.concat(*[F.lpad(value.cast("string"), width, "0") for value, width in parts])


def timestamp_id(created_at: Column | str, suffix: Column | str) -> Column:
    """Build an ID from a creation time and a 100-999 suffix."""
    created_at = F.col(created_at) if isinstance(created_at, str) else created_at
    suffix = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.concat(wall_clock_digits(created_at), F.lpad(suffix.cast("string"), 3, "0"))


def base_event_id(event_id: Column | str, prefix: str = "2024", width: int = 19) -> Column:
    """The ID given to an event in test batches: a year prefix and the zero-padded event number."""
    event_id = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.concat(F.lit(prefix), F.lpad(event_id.cast("string"), width, "0"))


def decode_id_time(txn_id: Column | str) -> Column:
    """Creation time encoded in an ID, as a wall-clock TIMESTAMP_NTZ; NULL if not a real time."""
    txn_id = F.col(txn_id) if isinstance(txn_id, str) else txn_id

    def part(start: int, length: int) -> Column:
        return F.substring(txn_id, start, length).cast("int")

    seconds = part(13, 2)
    micros = part(15, 6)
    exact_seconds = (seconds.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1000000)).cast("decimal(16,6)")
    built = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), exact_seconds)
    return F.when(txn_id.rlike(ID_PATTERN) & (seconds < 60), built)


def decode_id_suffix(txn_id: Column | str) -> Column:
    """The three-digit suffix of a well-formed ID whose time is real, else NULL."""
    txn_id = F.col(txn_id) if isinstance(txn_id, str) else txn_id
    return F.when(decode_id_time(txn_id).isNotNull(), F.substring(txn_id, 21, 3).cast("int"))
