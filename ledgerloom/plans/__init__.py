"""Jobs: each reads the named tables from a data folder and runs one plan.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``txn_bronze.parquet``, ``served_totals.parquet``, ...).
Jobs that write put their tables in a new folder under the session's shared
checkpoint directory and return what they wrote, read back.
"""
