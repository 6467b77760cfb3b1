"""Folding the serving logs: one run or many, stopped half-way, and inside running streams."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from datafolders import data_root
from ledgerloom.plans import compaction
from ledgerloom.plans.compaction import ServingTables, compact_serving
from ledgerloom.schemas import BRONZE_SCHEMA
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.versions import TableVersions
from ledgerloom.streaming.serving_stream import DailyTotalsStream, RawServingStream, bronze_stream

TABLES = ["served_txns", "serving_log", "served_totals", "totals_log"]
FOLDED_TOTALS_SQL = """
WITH folded AS (
  SELECT customer_id, transaction_date, daily_total, committed_at AS written_at
  FROM totals_log JOIN serving_batches USING (batch_id) WHERE committed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_date ORDER BY batch_id DESC) = 1
)
SELECT * FROM folded UNION ALL
SELECT customer_id, transaction_date, daily_total, written_at FROM served_totals s
WHERE NOT EXISTS (SELECT 1 FROM folded f WHERE f.customer_id = s.customer_id AND f.transaction_date = s.transaction_date)
"""


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _given(spark, folder):
    return {name: read_table(spark, table_path(folder, name)) for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_matches_sql_and_keeps_open_batches(spark, folder, tmp_path):
    folder = str(data_root() / folder)
    assert_same_rows(compact_serving(spark, folder, str(tmp_path / "s")), folder, compaction.COMPACTED_SERVING_SQL)
    after = ServingTables(spark, str(tmp_path / "s"), {})
    assert_same_rows(after.stored("served_totals").drop("batch_id"), folder, FOLDED_TOTALS_SQL)
    batches = read_table(spark, table_path(folder, "serving_batches"))
    open_batches = batches.where("committed_at is null").select("batch_id")
    for name in ("serving_log", "totals_log"):
        assert _bag(after.stored(name)) == _bag(_given(spark, folder)[name].join(open_batches, "batch_id", "left_semi").select(after.stored(name).columns))


def test_folding_in_several_runs_equals_folding_once(spark, sf0001, tmp_path):
    batches = read_table(spark, table_path(sf0001, "serving_batches"))
    once = ServingTables(spark, str(tmp_path / "once"), _given(spark, sf0001))
    once.fold(batches)
    often = ServingTables(spark, str(tmp_path / "often"), _given(spark, sf0001))
    low, high = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    for upto in (low, (low + high) // 2, high):
        often.fold(batches.where(F.col("batch_id") <= upto))
    for name in TABLES:
        assert _bag(often.stored(name).select(once.stored(name).columns)) == _bag(once.stored(name))


def _small(spark):
    day = datetime(2024, 10, 1)
    txn = "transaction_id string, customer_id string, amount double, transaction_date string, merchant string"
    tables = {
        "served_txns": spark.createDataFrame([("T1", "C1", 1.0, "x", "A", day), ("T2", "C2", 2.0, "x", "A", day + timedelta(9))], txn + ", written_at timestamp_ntz"),
        "serving_log": spark.createDataFrame([(5, "T2", "C2", 5.0, "x", "A"), (6, "T2", None, 6.0, "x", None), (6, "T2", None, 6.0, "x", None), (7, "T1", "C1", 7.0, "x", "A")],
                                             "batch_id long, " + txn),
        "served_totals": spark.createDataFrame([], "customer_id string, transaction_date date, daily_total double, written_at timestamp_ntz"),
        "totals_log": spark.createDataFrame([(6, "C1", day.date(), None)], "batch_id long, customer_id string, transaction_date date, daily_total double"),
    }

    def batches(**committed):
        rows = [(int(b[1:]), day, day + timedelta(hours=int(b[1:])) if done else None) for b, done in committed.items()]
        return spark.createDataFrame(rows, "batch_id long, started_at timestamp_ntz, committed_at timestamp_ntz")

    return tables, batches, day


def test_late_commit_of_an_earlier_batch_does_not_win(spark, tmp_path):
    tables, batches, day = _small(spark)
    store = ServingTables(spark, str(tmp_path), tables)
    store.fold(batches(b5=False, b6=True, b7=False))
    want = {"T1": ("C1", 1.0, day, None), "T2": (None, 6.0, day + timedelta(hours=6), 6)}
    rows = lambda df: {r["transaction_id"]: (r["customer_id"], r["amount"], r["written_at"], r["batch_id"]) for r in df.collect()}
    assert rows(store.stored("served_txns")) == want
    assert sorted(r["batch_id"] for r in store.stored("serving_log").collect()) == [5, 7]
    # Batch 5 commits last but is older than the row it would replace.
    store.fold(batches(b5=True, b6=True, b7=False))
    assert rows(store.stored("served_txns")) == want
    assert store.stored("served_totals").first()["daily_total"] is None


def test_stopped_fold_is_invisible_or_repeatable(spark, tmp_path, monkeypatch):
    tables, batches, _ = _small(spark)
    done = batches(b5=True, b6=True, b7=True)
    whole = ServingTables(spark, str(tmp_path / "whole"), tables)
    whole.fold(done)
    real, calls = TableVersions.publish, []

    def stops(self, new, **options):
        calls.append(sorted(new))
        if len(calls) == stop_at:
            if stop_at == 1:  # one base written, the other not
                new["served_txns"].write.parquet(f"{self.root}/served_txns/half")
            raise RuntimeError("stopped")
        return real(self, new, **options)

    monkeypatch.setattr(TableVersions, "publish", stops)
    for stop_at in (1, 2):
        calls.clear()
        store = ServingTables(spark, str(tmp_path / f"stop{stop_at}"), tables)
        with pytest.raises(RuntimeError, match="stopped"):
            store.fold(done)
        before = _bag(store.current("served_txns", done))
        assert before == _bag(whole.current("served_txns", done))
        assert store.stored("serving_log").count() == 4
        store.fold(done)
        assert _bag(store.stored("served_txns")) == _bag(whole.stored("served_txns"))
        assert store.stored("serving_log").count() == 0


def test_versions_switch_together_and_only_forward(spark, tmp_path):
    versions = TableVersions(spark, str(tmp_path))
    assert versions.latest() == (0, {}) and versions.table("a") is None
    versions.publish({"a": spark.range(2), "b": spark.range(3)})
    assert versions.publish({"a": spark.range(5)}) == {"a": 5}
    assert (versions.table("a").count(), versions.table("b").count()) == (5, 3)
    with pytest.raises(ValueError):
        versions.publish({"a": spark.range(1)}, version=2)
    assert versions.table("a").count() == 5


@pytest.mark.parametrize("stream", [RawServingStream, DailyTotalsStream])
def test_stream_that_folds_and_restarts_ends_in_the_same_table(spark, tmp_path, stream):
    hours = [datetime(2024, 10, 1, 8) + timedelta(hours=h) for h in range(6)]
    files = [[(f"f{h}.csv", i, at, f"2024100{1 + (h + i) % 3}{i}" if i < 4 else None, f"C{(h * i) % 3}", float(10 * h + i), f"2024-10-0{1 + i % 3}T00:00:00Z", "A")
              for i in range(5)] for h, at in enumerate(hours)]
    if stream is RawServingStream:
        stored = spark.createDataFrame([("20241001x", "C0", 1.0, "x", "A")], "transaction_id string, customer_id string, amount double, transaction_date string, merchant string")
    else:
        stored = spark.createDataFrame([("C9", hours[0].date(), 1.0)], "customer_id string, transaction_date date, daily_total double")
    tables = {}
    for every in (2, 1000):
        root = tmp_path / str(every)
        for rows in [files[3], files[0], files[4], files[1], files[5], files[2]]:
            spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(str(root / "in"))
            # A new object each time, as after a restart.
            job = stream(spark, str(root / "out"), stored, fold_every=every)
            job.start(bronze_stream(spark, str(root / "in")), str(root / "ckpt")).awaitTermination()
        tables[every] = _bag(job.table())
        folds = len(list((root / "out").glob("*-folded/versions/*/part-*")))
        assert folds >= 2 if every == 2 else folds == 0
    assert tables[2] == tables[1000]
