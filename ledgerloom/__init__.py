"""ledgerloom: batch and streaming processing of retail card transactions on Spark.

Raw transaction batches land as CSV files, are loaded uncleaned into a raw
("bronze") table, deduplicated, validated and summed into per-customer daily
totals ("silver"), and upserted into two keyed serving tables.  Every step is
a DataFrame transformation planned by Catalyst; see the README for a map.
"""

__all__ = ["schemas"]
