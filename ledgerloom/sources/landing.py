"""The landing zone: headed CSV batch files, one per batch.

Lines bind by position to the fixed five-column schema, never inferred.
Parsing is permissive as Spark's CSV reader is: missing fields are NULL,
extra fields are dropped, an empty field (quoted or not) is NULL, a
non-numeric amount is NULL while the other fields stay, ``NaN`` is NaN and
all other text is kept exactly, spaces and case included.

Two inputs are supported: CSV files in a folder (``read_landing_folder``)
and landing text already split into lines with their file name, line number
and modification time (``parse_landing_lines``).  Both give bronze rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import number_within_groups
from ledgerloom.schemas import BRONZE_COLUMNS, LANDING_HEADER, RAW_SCHEMA
from ledgerloom.session import durable

_RAW_TEXT_DDL = ", ".join(f"{f.name} string" for f in RAW_SCHEMA.fields)
_TEXT_DDL = ", ".join(f"f{i} string" for i in range(1, 4))
# Options giving RFC 4180 quoting (a quote inside a quoted field is doubled).
CSV_READ_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
# A decimal number as the landing files write amounts: optional sign, digits, optional point and digits, or NaN.
DECIMAL_AMOUNT = r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?|NaN)\z"
# What the parse reads as a number; Java forms such as 12f, 5d or 0x1p3 are text.
_NUMBER = r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*\z"
# A double-quoted field with doubled quotes inside it.  Possessive, so that a field of any length
# is matched without recursion.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def parse_line(line: Column) -> Column:
    """A landing line parsed to the five typed raw fields (a struct)."""
    fields = F.from_csv(line, _RAW_TEXT_DDL, CSV_READ_OPTIONS)
    return fields.withField("amount", read_amount(fields["amount"]))


def read_amount(text: Column) -> Column:
    """The number that ``text`` writes, or NULL if it is none."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double-quoted fields not counting."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_FIELD, "Q"), ",", -1))


def amount_text(line: Column) -> Column:
    """The third field of a line as text (NULL when empty)."""
    return F.from_csv(line, _TEXT_DDL, CSV_READ_OPTIONS)["f3"]


def second_field(line: Column) -> Column:
    """The second field of a line, the customer, as text (NULL when empty)."""
    return F.from_csv(line, _TEXT_DDL, CSV_READ_OPTIONS)["f2"]


def is_header_line(lines: DataFrame) -> Column:
    return F.col("line_no") == 1


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Bronze rows from landing lines (file_name, line_no, file_modified, line).

    The first line of a file is a header whatever it holds; empty lines give
    no row.  ``row_idx`` counts a file's data rows from 0 in line order; it is
    computed with a range-partitioned numbering, so a very large file is
    spread over many tasks instead of one window partition.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    numbered = number_within_groups(data, ["file_name"], ["line_no"], name="row_idx")
    return numbered.select(
        F.col("file_name").alias("source_file"),
        F.col("row_idx").cast("int").alias("row_idx"),
        F.col("file_modified").alias("landed_at"),
        parse_line(F.col("line")).alias("_f"),
    ).select("source_file", "row_idx", "landed_at", *[F.col(f"_f.{f.name}").alias(f.name) for f in RAW_SCHEMA.fields])


def malformed_reason(line: Column, *, padded_amounts: bool = False) -> Column:
    """What is wrong with a data line, or NULL if nothing is.

    With ``padded_amounts``, spaces and tabs around an amount are no fault, as the parse reads past them.
    """
    amount = amount_text(line)
    number = F.regexp_replace(amount, r"^[ \t]+|[ \t]+\z", "") if padded_amounts else amount
    bad_amount = amount.isNotNull() & ~number.rlike(DECIMAL_AMOUNT)
    return (
        F.when(line == "", F.lit("empty"))
        .when(field_count(line) != 5, F.lit("field_count"))
        .when(bad_amount, F.lit("bad_amount"))
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that the parse would silently change: empty, not of five fields, or with an amount that is no number."""
    body = lines.where(F.col("line_no") > 1)
    return body.select("file_name", "line_no", "line", malformed_reason(F.col("line"), padded_amounts=True).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_landing_files(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landing file: header check, line counts, damaged lines and whether bronze already has it."""
    reason = malformed_reason(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == LANDING_HEADER)), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("n_data_rows"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "") & reason.isNotNull()).alias("n_bad_lines"),
    )
    loaded = bronze.select(F.col("source_file").alias("file_name")).distinct().withColumn("_loaded", F.lit(True))
    return per_file.join(loaded, "file_name", "left").select(
        "file_name", "header_ok", "n_lines", "n_data_rows", "n_bad_lines",
        F.coalesce("_loaded", F.lit(False)).alias("already_loaded"),
    )


def new_landing_lines(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Lines of landing files whose name is not yet a source_file in bronze."""
    loaded = bronze.select(F.col("source_file").alias("file_name")).distinct()
    return lines.join(loaded, "file_name", "left_anti")


# CSV options for writing landing files that read back unchanged: RFC 4180
# quoting, NULL as an empty field, spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_landing_batches(bronze: DataFrame, folder: str) -> None:
    """Append one headed CSV file per source file to ``folder``, the file's distinct rows in row order.

    All rows of a batch go to one task, so a batch is never split over files.
    Files sit in a ``source_file=<name>`` sub-folder per batch.
    """
    rows = bronze.select(*BRONZE_COLUMNS).distinct()
    out = (
        rows.repartition("source_file")
        .sortWithinPartitions("source_file", "row_idx")
        .select("source_file", "transaction_id", "customer_id", "amount",
                F.col("transaction_date").alias("timestamp"), "merchant")
    )
    out.write.mode("append").options(**CSV_WRITE_OPTIONS).partitionBy("source_file").csv(folder)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows from the landing files under ``folder``, one row per line that is not blank.

    A file's first such line is its header, whatever it holds.  Quotes never
    span lines, so a stray quote damages its own line only, and a large file is
    read by many tasks.  ``row_idx`` is a row's place in its file: the rows in
    the blocks before its own, which one small row per block tells, plus its
    place in the block.  Rows are written once in between, because their places
    depend on how the files were dealt to tasks.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("source_file") if "source_file" in text.columns else F.element_at(F.split("_metadata.file_path", "/"), -1)
    placed = text.where(F.col("value").rlike(r"\S")).select(
        name.alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        parse_line(F.regexp_replace("value", "\r\\z", "")).alias("_f"),
    )
    placed = durable(placed, "landing-folder")
    per_block = placed.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return placed.join(per_block, ["_file", "_block"]).where(place > 0).select(
        "source_file", (place - 1).cast("int").alias("row_idx"), "landed_at", *[f"_f.{f.name}" for f in RAW_SCHEMA.fields])


def read_exported_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows from the files that ``write_landing_batches`` wrote, whose values may hold line breaks.

    Each file is read whole by one task, so that its rows keep their order, and
    only once.
    """
    df = (
        spark.read.schema(_RAW_TEXT_DDL)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .csv(folder)
        .withColumn("amount", read_amount(F.col("amount")))
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_mtime", F.col("_metadata.file_modification_time"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    start = F.min("_pos").over(Window.partitionBy("_file"))
    return df.select(
        "source_file",
        (F.col("_pos") - start).cast("int").alias("row_idx"),
        F.col("_mtime").cast("timestamp_ntz").alias("landed_at"),
        *[f.name for f in RAW_SCHEMA.fields],
    )


# SQL cross-check (DuckDB): what the exported files must read back as; an
# empty text cannot be told from NULL in a CSV file.
EXPORTED_ROWS_SQL = """
SELECT DISTINCT source_file, row_idx, nullif(transaction_id, '') AS transaction_id,
  nullif(customer_id, '') AS customer_id, amount, nullif(transaction_date, '') AS transaction_date,
  nullif(merchant, '') AS merchant
FROM txn_bronze
"""
