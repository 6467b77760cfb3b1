"""Parsing the mixed-format transaction time text into a calendar day.

Raw ``transaction_date`` text is either ISO (``2024-12-29T10:04:00Z``) or
day-first (``29/12/2024 10:04``).  The day is the one written in the text:
only a leading date is read, anything after it (time, offset, junk) is
ignored and no time zone is applied.  A date that does not exist in the
calendar, a two-digit year or any other text gives NULL.

The pattern-only parse is done by extracting the leading date with a regular
expression and handing exactly that to ``try_to_date``, which neither
depends on the legacy parser nor on ANSI settings of the session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading ISO date after optional white space: four-digit year, one- or two-digit month and day.
ISO_DAY_PREFIX = r"^\s*(\d{4}-\d{1,2}-\d{1,2})"
# Leading day-first date after optional white space: one- or two-digit day and month, four-digit year.
SLASH_DAY_PREFIX = r"^\s*(\d{1,2}/\d{1,2}/\d{4})"


def parse_mixed_date(text: Column | str) -> Column:
    """Day of a raw transaction time text: ISO first, then day-first, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    iso = F.try_to_date(F.regexp_extract(text, ISO_DAY_PREFIX, 1), "yyyy-M-d")
    slash = F.try_to_date(F.regexp_extract(text, SLASH_DAY_PREFIX, 1), "d/M/yyyy")
    return F.coalesce(iso, slash)


def parse_mixed_time(text: Column | str) -> Column:
    """Date and time of a raw transaction time text as a wall-clock time: ISO first, then day-first, else NULL.

    What follows is ignored, offsets included.
    """
    text = F.col(text) if isinstance(text, str) else text

    def read(pattern: str, *order: int) -> Column:
        part = lambda group: F.regexp_extract(text, pattern, group).try_cast("int") if group else F.lit(0)
        made = F.try_make_timestamp_ntz(*[part(group) for group in order])
        return F.when(part(order[-1]) < 60, made)  # a 60th second would count as the next minute

    return F.coalesce(read(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{2}):(\d{2})", 1, 2, 3, 4, 5, 6),
                      read(r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", 3, 2, 1, 4, 5, 0))


def slash_date_prefix(text: Column | str) -> Column:
    """True when the text starts, after optional white space, with d/M/yyyy digits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(SLASH_DAY_PREFIX), F.lit(False))


def day_sql(column: str) -> str:
    """The same day rule as a DuckDB SQL expression over ``column`` (used by SQL cross-checks)."""
    return (
        "coalesce("
        f"try_strptime(nullif(regexp_extract({column}, '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), ''), '%Y-%m-%d'), "
        f"try_strptime(nullif(regexp_extract({column}, '^\\s*(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), ''), '%d/%m/%Y')"
        ")::DATE"
    )
