"""Serving tables in the catalog, loads through a connector, erasure, histories and rolling windows."""

import csv
import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from datafolders import data_root
from ledgerloom.operators.customers import velocity_alerts
from ledgerloom.operators.serving import NullKeyError, rolling_spend
from ledgerloom.operators.silver import silver_as_of, silver_history
from ledgerloom.plans import loads
from ledgerloom.plans.connector import StoreTable, send_totals, send_transactions, serve_through_connector
from ledgerloom.plans.erasure import CUSTOMER_TABLES, erase_customer, pseudonymized_copy
from ledgerloom.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ledgerloom.sources.tables import (
    ORDER_PROPERTY,
    SchemaMismatch,
    create_serving_tables,
    read_table,
    table_path,
    table_property,
)
from ledgerloom.sources.versions import TableVersions


def _bag(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_serving_tables_keep_rows_when_declared_again(spark, sf0001):
    n_txns, n_totals = (read_table(spark, table_path(sf0001, t)).count() for t in ("served_txns", "served_totals"))
    want = [
        ("customer_transactions", 1, "transaction_id", "string", 1, n_txns),
        ("customer_transactions", 2, "customer_id", "string", None, n_txns),
        ("customer_transactions", 3, "amount", "double", None, n_txns),
        ("customer_transactions", 4, "transaction_date", "string", None, n_txns),
        ("customer_transactions", 5, "merchant", "string", None, n_txns),
        ("daily_customer_totals", 1, "customer_id", "string", 1, n_totals),
        ("daily_customer_totals", 2, "transaction_date", "date", 2, n_totals),
        ("daily_customer_totals", 3, "daily_total", "double", None, n_totals),
    ]
    for _ in range(2):  # the second run finds the first one's namespace in use
        assert [tuple(r) for r in loads.set_up_serving_tables(spark, sf0001).orderBy("table_name", "position").collect()] == want
    assert spark.table("dev.daily_customer_totals").count() == n_totals
    assert table_property(spark, "dev.daily_customer_totals", ORDER_PROPERTY) == "transaction_date DESC"


def test_only_missing_serving_tables_are_created(spark, tmp_path):
    create_serving_tables(spark, "partly", str(tmp_path / "w"))
    spark.sql("INSERT INTO partly.customer_transactions VALUES ('1', 'C1', 1.0D, 'x', 'A')")
    spark.sql("DROP TABLE partly.daily_customer_totals")
    create_serving_tables(spark, "partly")
    assert spark.table("partly.customer_transactions").count() == 1
    assert spark.table("partly.daily_customer_totals").count() == 0
    spark.sql("CREATE DATABASE other")
    spark.sql("CREATE TABLE other.customer_transactions (id STRING) USING parquet")
    with pytest.raises(SchemaMismatch):
        create_serving_tables(spark, "other")


@pytest.mark.parametrize("by_path", [True, False])
def test_connector_adds_to_its_target(spark, tmp_path, by_path):
    at = datetime(2024, 10, 1)
    bronze = spark.createDataFrame(
        [("a.csv", 0, at, "T1", "C1", 1.0, "x", "A"), ("a.csv", 1, at, "T1", None, math.nan, " x ", None), ("a.csv", 2, at, None, "C1", 1.0, "x", "A")],
        "source_file string, row_idx int, landed_at timestamp_ntz, transaction_id string, customer_id string, amount double, transaction_date string, merchant string")
    where = str(tmp_path / "store")
    target = StoreTable("parquet", {"compression": "gzip"}, where) if by_path else StoreTable("parquet", {"path": where, "compression": "gzip"})
    with pytest.raises(NullKeyError):
        send_transactions(bronze, target)
    with pytest.raises(AnalysisException):
        target.read(spark)
    assert send_transactions(bronze, target, drop_null_keys=True) == 1
    assert _bag(target.read(spark).collect()) == _bag([("T1", None, math.nan, " x ", None)])
    assert send_transactions(bronze, target, drop_null_keys=True) == 1
    assert target.read(spark).count() == 2
    assert all(".gz." in name for name in target.read(spark).inputFiles())
    with pytest.raises(Exception):
        StoreTable("no_such_connector", {"keyspace": "dev"}).add(bronze, "raw serving")


def test_connector_sends_latest_totals(spark, tmp_path, sf0001):
    totals = StoreTable("parquet", path=str(tmp_path / "totals"))
    serve_through_connector(spark, sf0001, totals=totals)
    assert _bag(totals.read(spark).collect()) == _bag(
        loads.compact_silver(spark, sf0001).where("transaction_date is not null").select("customer_id", "transaction_date", "daily_total").collect())
    with pytest.raises(NullKeyError):
        send_totals(spark.createDataFrame([("C1", None, 1.0, datetime(2024, 1, 1))], read_table(spark, table_path(sf0001, "silver_totals")).schema), totals)


@pytest.mark.parametrize("folder,customer", [("sf0.01", "C10042"), ("odd", "c10042"), ("sf0.001", "TRANSACTION")])
def test_erasure_leaves_all_other_rows(spark, tmp_path, folder, customer):
    folder = str(data_root() / folder)

    def is_theirs(row):
        text = next(csv.reader([row["line"]]), [])[1:2] if "line" in row else [row["customer_id"]]
        return bool(text) and text[0] is not None and text[0].strip(" ").upper() == customer.upper()

    counts = {r["table_name"]: tuple(r)[1:] for r in erase_customer(spark, folder, customer, str(tmp_path)).collect()}
    assert sorted(counts) == sorted(CUSTOMER_TABLES)
    left = TableVersions(spark, str(tmp_path))
    for name in CUSTOMER_TABLES:
        before = [r.asDict() for r in read_table(spark, table_path(folder, name)).collect()]
        theirs = [r for r in before if is_theirs(r)]
        kept = [r if not is_theirs(r) else r | {"line": loads.landing.LANDING_HEADER} for r in before
                if not is_theirs(r) or (name == "landing_lines" and r["line_no"] == 1)]
        assert counts[name] == (len(before), len(theirs), len(kept))
        assert _bag(left.table(name).collect()) == _bag(r.values() for r in kept)


def test_erased_customer_is_gone_and_first_lines_stay_headers(spark, tmp_path):
    # Made-up rows in every table, with the customer in several spellings.
    at, day = datetime(2024, 10, 1), date(2024, 10, 1)
    names = ["C10042", " c10042  ", "C100420", None, "C1"]
    lines = [("a.csv", 1, "1,C10042,5,x,A"), ("a.csv", 2, '2,"c10042 ",5,x,A'), ("a.csv", 3, "3,C7,5,x,A"), ("a.csv", 4, "")]
    spark.createDataFrame([(f, n, at, text) for f, n, text in lines], "file_name string, line_no int, file_modified timestamp_ntz, line string").write.parquet(
        str(tmp_path / "in" / "landing_lines.parquet"))
    for name in CUSTOMER_TABLES[1:]:
        spark.createDataFrame([(i, c, day) for i, c in enumerate(names)], "id int, customer_id string, day date").write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    first = {r[0]: tuple(r)[1:] for r in erase_customer(spark, str(tmp_path / "in"), root=str(tmp_path / "out")).collect()}
    assert first.pop("landing_lines") == (4, 2, 3)
    assert set(first.values()) == {(5, 2, 3)}
    left = TableVersions(spark, str(tmp_path / "out"))
    assert [r["line"] for r in left.table("landing_lines").orderBy("line_no").collect()] == [loads.landing.LANDING_HEADER, "3,C7,5,x,A", ""]
    for name in CUSTOMER_TABLES:
        left.table(name).write.parquet(str(tmp_path / "again" / f"{name}.parquet"))
    assert all(r["n_matched"] == 0 for r in erase_customer(spark, str(tmp_path / "again")).collect())


def test_pseudonymized_copy_keeps_everything_but_names(spark, tmp_path, odd):
    original = read_table(spark, table_path(odd, "txn_bronze")).select(BRONZE_COLUMNS).collect()
    copy = pseudonymized_copy(spark, odd, "made up for this test", str(tmp_path / "a")).collect()
    other = lambda rows: _bag(tuple(v for k, v in r.asDict().items() if k != "customer_id") for r in rows)
    assert other(copy) == other(original)
    texts = {r["customer_id"] for r in original} - {None}
    sizes = lambda rows: sorted(Counter(r["customer_id"] for r in rows if r["customer_id"] is not None).values())
    names = {r["customer_id"] for r in copy} - {None}
    assert sizes(copy) == sizes(original) and not names & texts and len(names) == len(texts)
    left = TableVersions(spark, str(tmp_path / "a"))
    totals = left.table("served_totals").join(left.table("txn_bronze").select("customer_id").distinct(), "customer_id", "left_semi").count()
    given = read_table(spark, table_path(odd, "served_totals")).join(read_table(spark, table_path(odd, "txn_bronze")).select("customer_id").distinct(), "customer_id", "left_semi")
    assert totals == given.count() > 0
    again = pseudonymized_copy(spark, odd, "made up for this test")
    assert {r[0] for r in again.select("customer_id").distinct().collect()} - {None} == names
    assert not {r[0] for r in pseudonymized_copy(spark, odd).select("customer_id").distinct().collect()} & names


def test_velocity_counts_sixty_minutes_with_both_ends(spark):
    at = datetime(2024, 10, 1)
    times = ["2024-10-01T09:00:00Z", "01/10/2024 9:30", " 2024-10-1T10:00:00+05:00", "2024-10-01T10:00:01Z", "2024-10-01T10:00:60Z", "2024-02-30T10:00:00Z", "2024-10-01"]
    rows = [("a.csv", i, at, f"T{i}", "C1", 1.0, t, "A") for i, t in enumerate(times)]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    got = velocity_alerts(bronze, 1).orderBy("event_time").collect()
    assert [(r["transaction_id"], r["n_hour"], r["spend_hour"]) for r in got] == [("T0", 1, 1.0), ("T1", 2, 2.0), ("T2", 3, 3.0), ("T3", 3, 3.0)]


def test_history_agrees_with_silver_at_any_moment(spark, odd):
    silver = read_table(spark, table_path(odd, "silver_totals"))
    history = silver_history(silver).cache()
    moments = [r[0] for r in silver.select("written_at").distinct().orderBy("written_at").collect()]
    for at in [moments[0] - timedelta(1), moments[0], *moments[5:: max(len(moments) // 4, 1)], moments[-1] + timedelta(1)]:
        t = F.lit(str(at)).cast("timestamp_ntz")
        held = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        assert _bag(held.select("customer_id", "transaction_date", "daily_total").collect()) == _bag(
            silver_as_of(silver, str(at)).select("customer_id", "transaction_date", "daily_total").collect())


def test_returning_total_starts_a_new_period(spark):
    hour = lambda h: datetime(2024, 10, 1, h)
    runs = [(1, 5.0), (1, 4.0), (2, 5.0), (3, math.nan), (4, math.nan), (5, 5.0), (5, 5.0)]
    silver = spark.createDataFrame([("C1", None, total, hour(h)) for h, total in runs],
                                   "customer_id string, transaction_date date, daily_total double, written_at timestamp_ntz")
    got = [tuple(r)[2:] for r in silver_history(silver).orderBy("version").collect()]
    assert _bag(got) == _bag([(1, 5.0, hour(1), hour(3)), (2, math.nan, hour(3), hour(5)), (3, 5.0, hour(5), None)])


def test_rolling_windows_count_calendar_days(spark):
    day = date(2024, 3, 31)
    rows = [(0, 1.0), (6, 2.0), (7, 4.0), (29, None), (30, 8.0), (37, math.nan), (44, 16.0), (70, None)]
    totals = spark.createDataFrame([("C1", day + timedelta(d), t) for d, t in rows] + [("c1", day, 99.0)],
                                   "customer_id string, transaction_date date, daily_total double")
    got = [tuple(r)[3:] for r in rolling_spend(totals).where("customer_id = 'C1'").orderBy("transaction_date").collect()]
    assert _bag(got) == _bag([(1.0, 1.0, 1), (3.0, 3.0, 2), (6.0, 7.0, 3), (None, 7.0, 3), (8.0, 14.0, 3), (math.nan, math.nan, 2), (16.0, math.nan, 3), (None, 16.0, 1)])
