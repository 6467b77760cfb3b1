"""The batch flow, restarts, incremental totals and silver appends, against DuckDB over a brute-force bronze."""

from collections import Counter
from datetime import date, datetime

import pandas as pd
import pytest

import brute
from compare import _norm
from datafolders import data_root
from ledgerloom.operators import serving, totals
from ledgerloom.plans import loads
from ledgerloom.plans.flow import BatchFlow, StopRequested
from ledgerloom.schemas import BRONZE_SCHEMA, LANDING_LINE_SCHEMA, SILVER_SCHEMA
from ledgerloom.sources.tables import SchemaMismatch, append_checked
from ledgerloom.sources.versions import TableVersions

MONEY = 0.0100001


def _counter(rows) -> Counter:
    return Counter(tuple(_norm(v, 2) for v in r) for r in rows)


def _close(got, want):
    a, b = _counter(got), _counter(want)
    if a == b:
        return
    only_a, only_b = sorted((a - b).elements(), key=repr), sorted((b - a).elements(), key=repr)
    assert len(only_a) == len(only_b), (only_a[:3], only_b[:3])
    for x, y in zip(only_a, only_b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and isinstance(v, float) and abs(u - v) <= MONEY), (x, y)


def _expected_serving_totals(data_dir):
    lines = pd.read_parquet(f"{data_dir}/landing_lines.parquet")
    bronze = brute.parse_lines(lines)
    con = brute.connect(data_dir, txn_bronze=bronze)
    con.execute(f"CREATE VIEW run_totals AS {totals.DAILY_TOTALS_SQL}")
    con.execute("CREATE VIEW silver_totals2 AS SELECT *, TIMESTAMP '2030-01-01' AS written_at FROM run_totals")
    sql = serving.UPSERT_TOTALS_SQL.replace("silver_totals", "silver_totals2")
    return con.execute(sql).fetchall(), bronze, con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_end_to_end_and_restart(spark, folder, tmp_path):
    data_dir = str(data_root() / folder)
    want, bronze, con = _expected_serving_totals(data_dir)
    _close([tuple(r) for r in loads.run_etl_end_to_end(spark, data_dir).collect()], want)
    for stop in ["bronze", "raw_serving", "silver"]:
        _close([tuple(r) for r in loads.resume_etl_after_stop(spark, data_dir, stop).collect()], want)

    counts = {r["stage"]: r["n_rows"] for r in loads.stage_row_counts(spark, data_dir).collect()}
    n_totals = con.execute("SELECT count(*), count(transaction_date) FROM run_totals").fetchone()
    assert counts == {
        "bronze": bronze.num_rows,
        "raw_served": sum(1 for v in bronze.column("transaction_id").to_pylist() if v is not None),
        "silver": n_totals[0],
        "totals_served": n_totals[1],
    }


def test_restart_repeats_only_unfinished_stages(spark, sf0001, tmp_path):
    root = str(tmp_path / "flow")
    inputs = loads._flow_inputs(spark, sf0001)
    with pytest.raises(StopRequested):
        BatchFlow(spark, root).run(inputs, stop_after="silver")
    first = BatchFlow(spark, root).finished()
    assert set(first) == {"bronze", "raw_serving", "silver"}
    done = BatchFlow(spark, root).run(inputs)
    assert done["bronze"].folders == first["bronze"].folders
    assert done["silver"].folders == first["silver"].folders
    # A run of a finished flow changes nothing.
    again = BatchFlow(spark, root).run(inputs)
    assert {k: v.folders for k, v in again.items()} == {k: v.folders for k, v in done.items()}
    # A half-written attempt folder without a journal entry is never read.
    spark.createDataFrame([("x",)], "y string").write.parquet(f"{root}/silver/attempt-partial")
    assert BatchFlow(spark, root).table("silver").count() == done["silver"].rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_totals(spark, folder):
    data_dir = str(data_root() / folder)
    lines = pd.read_parquet(f"{data_dir}/landing_lines.parquet")
    loaded = set(pd.read_parquet(f"{data_dir}/txn_bronze.parquet", columns=["source_file"]).source_file)
    new = brute.parse_lines(lines[~lines.file_name.isin(loaded)])
    con = brute.connect(data_dir, new_rows=new)
    con.execute("CREATE VIEW all_rows AS SELECT * FROM read_parquet('%s/txn_bronze.parquet') UNION ALL SELECT * FROM new_rows" % data_dir)
    sql = totals.DAILY_TOTALS_SQL.replace("FROM txn_bronze", "FROM all_rows")
    day = totals._DAY
    want = con.execute(
        f"""WITH t AS ({sql}), touched AS (
              SELECT DISTINCT customer_id, {day} AS transaction_date FROM new_rows WHERE customer_id IS NOT NULL)
            SELECT t.* FROM t WHERE EXISTS (SELECT 1 FROM touched k WHERE k.customer_id = t.customer_id
              AND k.transaction_date IS NOT DISTINCT FROM t.transaction_date)"""
    ).fetchall()
    _close([tuple(r) for r in loads.incremental_daily_totals(spark, data_dir).collect()], want)


def test_incremental_run_stores_bronze_and_silver(spark, tmp_path):
    # Made-up rows. T1 counts for C1 on the first; an earlier-landed copy that is invalid takes that total away.
    at = lambda h: datetime(2024, 10, 5, h)
    bronze = [("b.csv", 0, at(9), "T1", "C1", 5.0, "2024-10-01", "A"), ("b.csv", 1, at(9), "T2", "C2", 7.0, "2024-10-01", "A")]
    lines = [("a.csv", 1, at(8), "header"), ("a.csv", 2, at(8), "T1,C1,-1,2024-10-01,A"), ("a.csv", 3, at(8), "T3,C3,2.5,2024-10-02,A"), ("b.csv", 1, at(9), "x")]
    day = lambda d: date(2024, 10, d)
    silver = [("C1", day(1), 5.0, at(10)), ("C2", day(1), 7.0, at(10)), ("C3", day(2), 1.0, at(10)), ("C3", None, 1.0, at(10))]
    for name, rows, schema in (("txn_bronze", bronze, BRONZE_SCHEMA), ("landing_lines", lines, LANDING_LINE_SCHEMA), ("silver_totals", silver, SILVER_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    root = str(tmp_path / "stored")
    for want in ([("C3", day(2), 2.5)], []):  # the second run finds nothing new
        assert [tuple(r) for r in loads.incremental_daily_totals(spark, str(tmp_path / "in"), root).collect()] == want
        kept = spark.read.parquet(f"{root}/bronze").select("source_file", "row_idx", "transaction_id").collect()
        assert sorted(map(tuple, kept)) == [("a.csv", 0, "T1"), ("a.csv", 1, "T3"), ("b.csv", 0, "T1"), ("b.csv", 1, "T2")]
        stored = TableVersions(spark, root).table("silver").select("customer_id", "transaction_date", "daily_total").collect()
        assert Counter(map(tuple, stored)) == Counter([("C2", day(1), 7.0), ("C3", day(2), 2.5), ("C3", None, 1.0)])


def test_append_to_silver_keeps_rows_and_checks_schema(spark, sf001, tmp_path):
    out = loads.append_totals_to_silver(spark, sf001)
    silver = pd.read_parquet(f"{sf001}/silver_totals.parquet")
    con = brute.connect(sf001)
    new = con.execute(totals.DAILY_TOTALS_SQL).fetchall()
    got = [tuple(r) for r in out.select("customer_id", "transaction_date", "daily_total").collect()]
    old = [(r.customer_id, r.transaction_date.date() if hasattr(r.transaction_date, "date") else r.transaction_date,
            r.daily_total) for r in silver.itertuples(index=False)]
    _close(got, old + new)

    target = str(tmp_path / "silver")
    good = spark.createDataFrame([("C1", None, 1.0, None)], SILVER_SCHEMA)
    assert append_checked(good, target, SILVER_SCHEMA) == 1
    bad = spark.createDataFrame([("C1", "2024-01-01", 1.0)], "customer_id string, transaction_date string, daily_total double")
    with pytest.raises(SchemaMismatch):
        append_checked(bad, target, SILVER_SCHEMA)
    assert spark.read.parquet(target).count() == 1


def test_flow_from_landing_files_and_silver_append(spark, sf0001, tmp_path):
    from ledgerloom.sources.landing import write_landing_batches
    from ledgerloom.sources.tables import create_serving_tables, read_table, table_path

    bronze = read_table(spark, table_path(sf0001, "txn_bronze"))
    folder = str(tmp_path / "landing")
    write_landing_batches(bronze, folder)
    inputs = {
        "landing_folder": folder,
        "served_txns": read_table(spark, table_path(sf0001, "served_txns")).select(
            "transaction_id", "customer_id", "amount", "transaction_date", "merchant"),
        "served_totals": read_table(spark, table_path(sf0001, "served_totals")).select(
            "customer_id", "transaction_date", "daily_total"),
    }
    first = BatchFlow(spark, str(tmp_path / "run1"))
    done = first.run(inputs)
    assert done["bronze"].rows == bronze.dropDuplicates(["source_file", "row_idx"]).count()
    second = BatchFlow(spark, str(tmp_path / "run2"), silver_mode="append", base_silver=done["silver"].folders)
    done2 = second.run(inputs)
    assert second.table("silver").count() == 2 * done["silver"].rows
    assert done2["totals_serving"].counts["keys_stored"] == done["totals_serving"].counts["keys_stored"]

    names = create_serving_tables(spark, "ledger_test", str(tmp_path / "warehouse"))
    assert create_serving_tables(spark, "ledger_test", str(tmp_path / "warehouse")) == names
    assert spark.table(names[1]).columns == ["customer_id", "transaction_date", "daily_total"]


def test_clustered_layout_files(spark, sf001):
    from pyspark.sql import functions as F

    out = loads.clustered_totals_layout(spark, sf001).withColumn("_file", F.input_file_name())
    rows = out.collect()
    files_per_customer = {}
    for r in rows:
        files_per_customer.setdefault(r["customer_id"], set()).add(r["_file"])
    assert all(len(f) == 1 for f in files_per_customer.values())
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_file"], []).append(r)
    for file_rows in by_file.values():
        keys = [(r["customer_id"], -r["transaction_date"].toordinal()) for r in file_rows]
        assert keys == sorted(keys)
    assert len(rows) == spark.read.parquet(f"{sf001}/served_totals.parquet").count()


def test_export_writes_one_headed_file_per_batch(spark, sf0001, tmp_path):
    import glob
    import os

    folder = str(tmp_path / "landing")
    back = loads.export_landing_csv(spark, sf0001, folder)
    batches = {r[0] for r in back.select("source_file").distinct().collect()}
    for b in batches:
        files = glob.glob(os.path.join(folder, f"source_file={b}", "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.readline().rstrip("\n") == "transaction_id,customer_id,amount,timestamp,merchant"


def test_failed_stage_raises(spark, sf0001, tmp_path):
    from ledgerloom.plans.flow import StageFailed

    inputs = loads._flow_inputs(spark, sf0001)
    inputs["served_txns"] = inputs["served_txns"].withColumnRenamed("merchant", "shop")
    flow = BatchFlow(spark, str(tmp_path / "flow"))
    with pytest.raises(StageFailed):
        flow.run(inputs)
    assert set(flow.finished()) == {"bronze"}


def test_quarantine_and_clean_add_up(spark, sf001):
    from ledgerloom.operators.cleaning import clean_transactions
    from ledgerloom.sources.tables import read_table, table_path

    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    assert loads.quarantine_rejected_rows(spark, sf001).count() + clean_transactions(bronze).count() == bronze.count()


def test_serving_loads_refuse_null_keys_unless_asked(spark, odd):
    from ledgerloom.operators.serving import NullKeyError

    with pytest.raises(NullKeyError):
        loads.load_raw_serving(spark, odd)
    assert loads.load_identified_transactions(spark, odd).where("transaction_id IS NULL").count() == 0


def test_loaded_totals_are_stored_clustered(spark, sf001):
    from pyspark.sql import functions as F

    rows = loads.load_dated_totals(spark, sf001).withColumn("_file", F.input_file_name()).collect()
    files_per_customer = {}
    by_file = {}
    for r in rows:
        files_per_customer.setdefault(r["customer_id"], set()).add(r["_file"])
        by_file.setdefault(r["_file"], []).append((r["customer_id"], -r["transaction_date"].toordinal()))
    assert all(len(f) == 1 for f in files_per_customer.values())
    assert all(keys == sorted(keys) for keys in by_file.values())
