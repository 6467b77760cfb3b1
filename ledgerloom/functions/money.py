"""Money rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(amount: Column | str, scale: int = 2) -> Column:
    """Round half-up to ``scale`` decimal places (``round``, not banker's ``bround``)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount, scale)
