"""Hand-built rows with exact expected results, properties, and plan checks."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import _norm
from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.functions.ids import decode_id_time
from ledgerloom.operators.arrival import arrival_sequence, dedup_first_arrival
from ledgerloom.operators.cleaning import clean_transactions, rejected_rows
from ledgerloom.operators.sequence import number_rows, number_within_groups
from ledgerloom.operators.serving import NullKeyError, reject_null_keys, upsert_totals
from ledgerloom.operators.totals import daily_totals
from ledgerloom.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ledgerloom.sources.tables import read_table, table_path

T0 = datetime(2025, 12, 29, 12, 0, 0)


def bag(df) -> Counter:
    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


def bronze_rows(spark, rows):
    """Rows in arrival order: one file, row_idx = position."""
    data = [("f1.csv", i, T0, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


EDGE = [
    ("T1", "C1", 10.10, "2025-12-28T23:59:59Z", "A"),
    ("T2", "C1", 20.20, "28/12/2025 08:00", "A"),
    ("T2", "C2", 99.00, "2025-12-28T09:00:00Z", "A"),
    ("T3", "C1", -5.00, "2025-12-29T00:00:00Z", "A"),
    ("T3", "C1", 5.00, "2025-12-29T00:00:01Z", "A"),
    ("T4", None, 7.00, "2025-12-29T01:00:00Z", "A"),
    ("T5", "C2", 0.00, "2025-12-29T02:00:00Z", "A"),
    ("T6", "C2", None, "2025-12-29T03:00:00Z", "A"),
    ("T7", "C2", 250000.00, "2025-12-29T04:00:00Z", "???INVALID###"),
    ("T8", "C2", 3.00, "not a date", "A"),
    ("T9", "C3", 1.50, "01/02/2025 10:00", "A"),
    (None, "C3", 2.00, "2025-02-01T10:00:00Z", "A"),
    (None, "C3", 4.00, "2025-02-01T11:00:00Z", "A"),
]


def test_edge_fixture_totals(spark):
    got = {(r[0], r[1]): r[2] for r in daily_totals(bronze_rows(spark, EDGE)).collect()}
    assert got == {
        ("C1", date(2025, 12, 28)): 30.3,
        ("C2", None): 3.0,
        ("C2", date(2025, 12, 29)): 250000.0,
        ("C3", date(2025, 2, 1)): 3.5,
    }


def test_edge_fixture_rejections_add_up(spark):
    df = bronze_rows(spark, EDGE + [EDGE[0]])  # a second, identical copy of T1's row
    df = df.union(df.where(F.col("row_idx") == 0))
    rejected = {(r["row_idx"], r["reason"]) for r in rejected_rows(df).collect()}
    assert (2, "duplicate") in rejected and (4, "duplicate") in rejected and (12, "duplicate") in rejected
    assert (3, "bad_amount") in rejected and (5, "no_customer") in rejected
    assert (6, "bad_amount") in rejected and (7, "bad_amount") in rejected
    assert (0, "duplicate") in rejected
    assert rejected_rows(df).count() + clean_transactions(df).count() == df.count()


DATES = [
    ("2025-12-29T01:01:27Z", date(2025, 12, 29)), ("2025-12-29", date(2025, 12, 29)),
    ("29/12/2025 10:04", date(2025, 12, 29)), ("29/12/2025", date(2025, 12, 29)),
    ("2025-12-29T23:30:00-05:00", date(2025, 12, 29)), ("2025-12-29junk", date(2025, 12, 29)),
    (" 2025-12-29", date(2025, 12, 29)), ("2025-1-5", date(2025, 1, 5)), ("5/1/2025 1:00", date(2025, 1, 5)),
    ("2025-02-30T00:00:00Z", None), ("31/02/2025 10:00", None), ("12/29/2025 10:04", None),
    ("garbage", None), ("", None), (None, None), ("29/12/25 10:04", None), ("2024-11-31T10:00:00Z", None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    assert got == [d for _, d in DATES]


def test_id_time_decoding(spark):
    ids = ["20241014153545305100546", "20241131000000000000100", "20241014235960000000100", "2024101415354530510054",
           "2024101415354530510054x", " 20241014153545305100546"]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "i string").select(decode_id_time("i")).collect()]
    assert got[0] == datetime(2024, 10, 14, 15, 35, 45, 305100)
    assert got[1:] == [None] * 5


def test_upsert_fixtures(spark):
    def totals(rows):
        return spark.createDataFrame(rows, "customer_id string, transaction_date date, daily_total double")

    def silver(rows):
        return spark.createDataFrame(rows, SILVER_SCHEMA)

    d1, d2 = date(2025, 1, 1), date(2025, 1, 2)
    t1, t2 = datetime(2025, 1, 3), datetime(2025, 1, 4)
    def run(cur, inc):
        return sorted(tuple(r) for r in upsert_totals(totals(cur), silver(inc)).collect())

    assert run([("C1", d1, 10.0)], [("C1", d1, 12.0, t1)]) == [("C1", d1, 12.0)]
    assert run([("C1", d1, 10.0)], [("C1", d2, 5.0, t1)]) == [("C1", d1, 10.0), ("C1", d2, 5.0)]
    assert run([], [("C1", d1, 1.0, t1), ("C1", d1, 2.0, t2)]) == [("C1", d1, 2.0)]
    assert run([("C1", d1, 10.0)], [("C1", d1, None, t1)]) == [("C1", d1, None)]
    with pytest.raises(NullKeyError):
        reject_null_keys(silver([("C1", None, 3.0, t1)]), ["customer_id", "transaction_date"])
    kept, dropped = reject_null_keys(silver([("C1", None, 3.0, t1)]), ["customer_id", "transaction_date"], drop=True)
    assert kept.count() == 0 and dropped == 1


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    once = dedup_first_arrival(bronze)
    twice = dedup_first_arrival(once.select(*bronze.columns))
    assert bag(once) == bag(twice)
    assert bag(daily_totals(bronze)) == bag(daily_totals(bronze.repartition(13)))


def test_numbering_splits_a_hot_group(spark):
    # One group holds most rows; it must be numbered 0..n-1 across several range partitions.
    rows = [("hot", i) for i in range(5000)] + [(f"g{i % 7}", i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, k long")
    out = number_within_groups(df, ["g"], ["k"], name="idx", partitions=6)
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r["g"], []).append((r["k"], r["idx"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs))), g
    seq = number_rows(df, ["g", "k"], partitions=6).collect()
    assert sorted(r["seq"] for r in seq) == list(range(1, len(rows) + 1))


def test_arrival_sequence_is_dense_in_arrival_order(spark, sf001):
    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    got = arrival_sequence(bronze).join(
        bronze.select("source_file", "row_idx", "landed_at").distinct(), ["source_file", "row_idx"]
    ).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, len(got) + 1))
    keys = [(r["landed_at"], r["source_file"], r["row_idx"]) for r in got]
    assert keys == sorted(keys)


def test_flagship_plan_shape(spark, sf001):
    plan = daily_totals(read_table(spark, table_path(sf001, "txn_bronze")))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "merchant" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "folder,null_every,groups,total",
    [("sf0.001", 31, 391, 471872.96), ("sf0.01", 31, 3930, 5595050.11), ("sf0.001", 30, 392, 46875.93),
     ("sf0.01", 30, 3928, 470202.15)],
)
def test_totals_of_dirty_events(spark, folder, null_every, groups, total):
    from datafolders import data_root
    from ledgerloom.plans.synthetic import dirty_bronze_from_events

    dirty = dirty_bronze_from_events(spark, str(data_root() / folder), null_every)
    # Bronze-shaped: one file per batch of 400 events, files landing in batch order.
    bronze = dirty.select(
        F.format_string("batch_%08d.csv", "batch_id").alias("source_file"),
        F.col("row_idx").cast("int").alias("row_idx"),
        F.lit(T0).cast("timestamp_ntz").alias("landed_at"),
        "transaction_id", "customer_id", "amount", "transaction_date", "merchant",
    )
    out = daily_totals(bronze).agg(F.count(F.lit(1)), F.sum("daily_total")).first()
    assert out[0] == groups
    assert abs(out[1] - total) < 0.005


def test_date_rule_ignores_the_parser_policy(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    assert got == [d for _, d in DATES]
