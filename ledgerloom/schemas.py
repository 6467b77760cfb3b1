"""Column names and schemas shared by every job.

Schemas are declared, never inferred: landing CSV fields bind by position to
RAW_SCHEMA, and transaction IDs stay strings (23 digits overflow BIGINT).
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The five value columns of a raw transaction, in landing-file order.
RAW_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "merchant"]
# Columns after the key in the raw serving table.
VALUE_COLUMNS = ["customer_id", "amount", "transaction_date", "merchant"]
# Columns that say where a raw row came from; together they give arrival order.
ARRIVAL_COLUMNS = ["landed_at", "source_file", "row_idx"]
BRONZE_COLUMNS = ["source_file", "row_idx", "landed_at"] + RAW_COLUMNS
TOTALS_COLUMNS = ["customer_id", "transaction_date", "daily_total"]
TOTALS_KEY = ["customer_id", "transaction_date"]
TXN_KEY = ["transaction_id"]

# Header line the landing files are written with.  The fourth column is called
# "timestamp" in the files and "transaction_date" in every table.
LANDING_HEADER = "transaction_id,customer_id,amount,timestamp,merchant"

# Merchant names the generator draws from, and the corrupt sentinel it injects.
KNOWN_MERCHANTS = ["STORE_23", "ONLINE_SHOP", "GAS_STATION", "TECH_MART", "COFFEE_HOUSE"]
INVALID_MERCHANT = "???INVALID###"

RAW_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("transaction_date", StringType()),
        StructField("merchant", StringType()),
    ]
)

BRONZE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("row_idx", IntegerType()),
        StructField("landed_at", TimestampNTZType()),
    ]
    + RAW_SCHEMA.fields
)

TOTALS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("daily_total", DoubleType()),
    ]
)

SILVER_SCHEMA = StructType(TOTALS_SCHEMA.fields + [StructField("written_at", TimestampNTZType())])

SERVED_TXN_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("written_at", TimestampNTZType())])

LANDING_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("file_modified", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)
