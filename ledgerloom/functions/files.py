"""Landing-file names.

Landing files are named ``transactions_batch_yyyyMMdd_HHmmss_ffffff.csv``
from their creation time, so names sort by creation time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"transactions_batch_(\d{8})_(\d{6})_(\d{6})\.csv"


def file_created_date(name: Column | str) -> Column:
    """Creation day from a landing-file name, NULL if the name does not follow the pattern."""
    name = F.col(name) if isinstance(name, str) else name
    return F.try_to_date(F.regexp_extract(name, FILE_NAME_PATTERN, 1), "yyyyMMdd")


def file_created_at(name: Column | str) -> Column:
    """Creation time to the microsecond from a landing-file name, as TIMESTAMP_NTZ."""
    name = F.col(name) if isinstance(name, str) else name
    day = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    clock = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    micros = F.regexp_extract(name, FILE_NAME_PATTERN, 3)
    seconds = (F.substring(clock, 5, 2).cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1000000)).cast(
        "decimal(16,6)"
    )
    built = F.try_make_timestamp_ntz(
        F.substring(day, 1, 4).cast("int"),
        F.substring(day, 5, 2).cast("int"),
        F.substring(day, 7, 2).cast("int"),
        F.substring(clock, 1, 2).cast("int"),
        F.substring(clock, 3, 2).cast("int"),
        seconds,
    )
    return F.when((F.length(day) == 8) & (F.substring(clock, 5, 2).cast("int") < 60), built)
