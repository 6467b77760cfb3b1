"""Read-only jobs: reports and derived views over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import arrival, cleaning, customers, profiling, segments, serving, silver, sketches, totals, tracing
from ledgerloom.operators.anomaly import score_amounts
from ledgerloom.operators.files import late_landed_files as late_files
from ledgerloom.sources.tables import read_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


# Raw table: ordering, deduplication and cleaning.
def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw row per transaction ID, the first to arrive."""
    return arrival.dedup_first_arrival(_t(spark, data_dir, "txn_bronze"))


def arrival_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw row's 1-based position in arrival order."""
    return arrival.arrival_sequence(_t(spark, data_dir, "txn_bronze"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, valid raw rows with the day parsed: the input of the daily totals."""
    return cleaning.clean_transactions(_t(spark, data_dir, "txn_bronze"))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw row's date text and the calendar day it parses to."""
    return profiling.parsed_dates(_t(spark, data_dir, "txn_bronze"))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that yield no day, with their frequency."""
    return profiling.unparseable_dates(_t(spark, data_dir, "txn_bronze"))


def lost_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs lost because the surviving copy was invalid while another was valid."""
    return profiling.lost_valid_transactions(_t(spark, data_dir, "txn_bronze"))


def conflicting_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs whose copies disagree in any value."""
    return profiling.conflicting_duplicate_ids(_t(spark, data_dir, "txn_bronze"))


def decode_transaction_id_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time and suffix encoded in each transaction ID."""
    return profiling.decode_transaction_ids(_t(spark, data_dir, "txn_bronze"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dated two or more days before their file was created."""
    return profiling.late_arrivals(_t(spark, data_dir, "txn_bronze"))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that arrived over an hour after creation, and how many later files overtook them."""
    return late_files(_t(spark, data_dir, "txn_bronze"))


# Raw table: quality profiles.
def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per merchant text, known or corrupt."""
    return profiling.merchant_profile(_t(spark, data_dir, "txn_bronze"))


def malformed_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer texts not of the form C plus five digits."""
    return profiling.malformed_customer_ids(_t(spark, data_dir, "txn_bronze"))


def file_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: counts, NULL counts and value ranges."""
    return profiling.file_column_stats(_t(spark, data_dir, "txn_bronze"))


def landing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: counts of each known fault pattern."""
    return profiling.landing_quality_profile(_t(spark, data_dir, "txn_bronze"))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of raw rows: the key skew to plan for."""
    return sketches.heavy_hitter_customers(_t(spark, data_dir, "txn_bronze"))


def sample_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of raw rows for manual review."""
    return sketches.sample_rows(_t(spark, data_dir, "txn_bronze"), 0.01, seed=7)


def amount_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions scored against their customer's usual spending."""
    return score_amounts(_t(spark, data_dir, "txn_bronze"))


# Daily totals and their reports.
def build_daily_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per customer and day, computed without writing them."""
    return totals.daily_totals(_t(spark, data_dir, "txn_bronze"))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: paying customers, clean transactions and their total."""
    return totals.daily_overview(_t(spark, data_dir, "txn_bronze"))


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three biggest spenders of each day."""
    return totals.top_customers_per_day(totals.daily_totals(_t(spark, data_dir, "txn_bronze")), 3)


def nan_poisoned_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals made NaN by a NaN amount."""
    return totals.nan_poisoned_totals(_t(spark, data_dir, "txn_bronze"))


def survivor_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals that change when the last copy of an ID survives instead of the first."""
    return totals.survivor_sensitivity(_t(spark, data_dir, "txn_bronze"))


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers per day."""
    return sketches.approx_distinct_customers_per_day(_t(spark, data_dir, "txn_bronze"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per merchant."""
    return sketches.approx_amount_quantiles(_t(spark, data_dir, "txn_bronze"))


# Serving tables.
def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows for a batch of requested transaction IDs."""
    return serving.lookup_transactions(_t(spark, data_dir, "txn_lookups"), _t(spark, data_dir, "served_txns"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested customer's daily totals newest first, within the asked range and count."""
    return serving.customer_history(_t(spark, data_dir, "history_requests"), _t(spark, data_dir, "served_totals"))


def latest_days_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served customer's seven most recent daily totals."""
    return serving.latest_days(_t(spark, data_dir, "served_totals"), 7)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served customer: active days, spend and first and last day."""
    return serving.customer_spend_summary(_t(spark, data_dir, "served_totals"))


def totals_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which serving total keys a silver load would insert, change or leave."""
    return serving.totals_upsert_changes(_t(spark, data_dir, "served_totals"), _t(spark, data_dir, "silver_totals"))


def txn_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transaction IDs a raw load would insert, overwrite or leave."""
    return serving.txn_upsert_changes(_t(spark, data_dir, "served_txns"), _t(spark, data_dir, "txn_bronze"))


def replay_loads_into_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw serving table after replaying every file as a load, with each value's origin."""
    return serving.replay_loads(_t(spark, data_dir, "served_txns"), _t(spark, data_dir, "txn_bronze"))


def reconcile_bronze_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: rows sent against distinct keys stored."""
    return profiling.reconcile_bronze_serving(_t(spark, data_dir, "txn_bronze"), _t(spark, data_dir, "served_txns"))


def serving_rows_without_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows whose ID is gone from the raw table."""
    return profiling.serving_rows_without_source(_t(spark, data_dir, "served_txns"), _t(spark, data_dir, "txn_bronze"))


# Silver.
def silver_rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days that silver holds with different totals."""
    return silver.silver_rerun_conflicts(_t(spark, data_dir, "silver_totals"))


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as of 2024-12-01, compacted."""
    return silver.silver_as_of(_t(spark, data_dir, "silver_totals"), "2024-12-01 00:00:00")


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily total silver has given, with the period in which it held."""
    return silver.silver_history(_t(spark, data_dir, "silver_totals"))


# Added reports.
def rolling_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend over the last 7 and 30 days for every customer and served day."""
    return serving.rolling_spend(_t(spark, data_dir, "served_totals"))


def card_velocity_alerts(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Purchases that follow others by the same customer within an hour."""
    return customers.velocity_alerts(_t(spark, data_dir, "txn_bronze"), min_count)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first week buy again in later weeks."""
    return customers.weekly_retention(_t(spark, data_dir, "served_totals"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers in ``k`` groups by how much, how often and how recently they buy."""
    return segments.segment_customers(_t(spark, data_dir, "served_totals"), k)


def trace_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every requested transaction ID between raw file and daily total."""
    return tracing.trace_transactions(_t(spark, data_dir, "txn_lookups"), _t(spark, data_dir, "txn_bronze"), _t(spark, data_dir, "served_txns"))


def repeated_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose rows bronze holds more than once, i.e. a batch that landed twice."""
    return profiling.repeated_landing_files(_t(spark, data_dir, "txn_bronze"))


def daily_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions and spend per day and merchant text."""
    return totals.daily_merchant_totals(_t(spark, data_dir, "txn_bronze"))
