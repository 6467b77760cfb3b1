"""Column-level functions: pure ``Column -> Column`` expressions, JVM-side."""

from ledgerloom.functions.dates import parse_mixed_date, slash_date_prefix
from ledgerloom.functions.ids import decode_id_time, decode_id_suffix, timestamp_id, base_event_id
from ledgerloom.functions.money import round_money
from ledgerloom.functions.files import file_created_at, file_created_date

__all__ = [
    "parse_mixed_date",
    "slash_date_prefix",
    "decode_id_time",
    "decode_id_suffix",
    "timestamp_id",
    "base_event_id",
    "round_money",
    "file_created_at",
    "file_created_date",
]
