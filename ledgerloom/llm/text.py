"""Column expressions that the text operators share: words, word counts and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that separate words: everything but digits and letters.
_SEPARATORS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())
_SPACED_WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII characters.

    Only A-Z is lower-cased.  One character mapping does both jobs, so the
    split works on a plain space and needs no regular expression.  NULL has no
    words.
    """
    spaced = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def spaced_word_count(text: Column) -> Column:
    """Number of words set apart by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_SPACED_WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A 64-bit hash of the whole text.

    Together with the document id it names a row's content, so rows can be
    regrouped without carrying their text, and repeated rows share one key.
    """
    return F.xxhash64(text)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
