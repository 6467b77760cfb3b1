"""The generator: per-batch hit counts of each fault rule, reproducibility, and a full landing round."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from datafolders import data_root
from ledgerloom.operators import generator
from ledgerloom.operators.generator import dirty_batches, generate_transactions
from ledgerloom.operators.totals import daily_totals
from ledgerloom.plans import synthetic
from ledgerloom.plans.flow import BatchFlow
from ledgerloom.schemas import INVALID_MERCHANT, KNOWN_MERCHANTS
from ledgerloom.sources.landing import write_landing_batches


def test_clean_rows_are_in_range_and_reproducible(spark):
    a = generate_transactions(spark, n_batches=5, seed=3)
    b = generate_transactions(spark, n_batches=5, seed=3, partitions=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert len({r["transaction_id"] for r in rows}) == len(rows)
    assert all(len(r["transaction_id"]) == 23 and r["transaction_id"].isdigit() for r in rows)
    assert all(5 <= float(r["amount"]) <= 500 for r in rows)
    for batch in range(5):
        assert len({r["customer_id"] for r in rows if r["batch_id"] == batch}) <= 50
    now = datetime(2025, 12, 29, 14, 2, 16)
    made = [datetime.strptime(r["transaction_id"][:20], "%Y%m%d%H%M%S%f") for r in rows]
    assert all(0 <= (now - at).total_seconds() < 60 for at in made)
    assert all(0 <= (now - r["transaction_time"]).total_seconds() < 86400 for r in rows)


def test_dealt_ids_are_all_different_and_limited(spark, monkeypatch):
    monkeypatch.setattr(generator, "_SUFFIXES", 3)
    monkeypatch.setattr(generator, "ID_SPACE", 60)
    now = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    ids = [r[0] for r in spark.range(60).select(generator.dealt_id(8, now, F.col("id"))).collect()]
    assert len(set(ids)) == 60
    with pytest.raises(Exception, match="transaction IDs"):
        spark.range(61).select(generator.dealt_id(8, now, F.col("id"))).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_generated_like_given_ones(spark, folder):
    folder = str(data_root() / folder)
    bronze = spark.read.parquet(f"{folder}/txn_bronze.parquet")
    rows = synthetic.generate_transactions(spark, folder).collect()
    keys = {(r["source_file"], r["row_idx"]) for r in bronze.select("source_file", "row_idx").collect()}
    assert len(rows) == len(keys) and {(r["source_file"], r["row_idx"]) for r in rows} == keys
    assert all(v is not None for r in rows for v in r)
    now = bronze.agg(F.max("landed_at")).first()[0]
    ids = {r["transaction_id"] for r in rows}
    assert len(ids) == len(rows) and all(len(i) == 23 and 100 <= int(i[20:]) <= 999 for i in ids)
    assert all(timedelta(0) <= now - datetime.strptime(i[:20], "%Y%m%d%H%M%S%f") <= timedelta(minutes=1) for i in ids)
    times = [datetime.strptime(r["transaction_date"], "%Y-%m-%dT%H:%M:%SZ") for r in rows]
    assert all(timedelta(0) <= now - t <= timedelta(days=1) for t in times)
    n = len(rows)
    assert all(5 <= r["amount"] <= 500 and round(r["amount"], 2) == r["amount"] for r in rows)
    assert abs(sum(r["amount"] for r in rows) / n - 252.5) <= 715 / n**0.5
    merchants = Counter(r["merchant"] for r in rows)
    assert set(merchants) == set(KNOWN_MERCHANTS) and all(abs(c - n / 5) <= 2 * n**0.5 for c in merchants.values())
    pools = {}
    for r in rows:
        pools.setdefault(r["source_file"], set()).add(r["customer_id"])
    assert max(map(len, pools.values())) <= 50
    again = generator.generate_like(bronze.repartition(3, "amount")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other = generator.generate_like(bronze, seed=1).collect()
    assert not ids & {r["transaction_id"] for r in other} or sorted(map(tuple, other)) != sorted(map(tuple, rows))


def test_fault_hits_per_batch(spark):
    dirty = dirty_batches(generate_transactions(spark, n_batches=5, seed=1), seed=1).collect()
    per_batch = Counter()
    for r in dirty:
        b = r["batch_id"]
        per_batch[(b, "null")] += r["customer_id"] is None
        per_batch[(b, "neg")] += r["amount"] < 0
        per_batch[(b, "slash")] += "/" in r["transaction_date"]
        per_batch[(b, "outlier")] += abs(r["amount"]) > 500
        per_batch[(b, "invalid")] += r["merchant"] == INVALID_MERCHANT
    for b in range(5):
        assert per_batch[(b, "null")] == 14 and per_batch[(b, "neg")] == 6
        assert per_batch[(b, "slash")] == 7 and per_batch[(b, "outlier")] == 5
        assert 150 <= per_batch[(b, "invalid")] <= 230
        ids = [r["transaction_id"] for r in dirty if r["batch_id"] == b]
        assert len(ids) - len(set(ids)) == 7


def test_generate_land_and_run(spark, tmp_path):
    raw = dirty_batches(generate_transactions(spark, n_batches=4, seed=5), seed=5)
    bronze = raw.select(
        "source_file", F.col("row_idx").cast("int").alias("row_idx"),
        F.lit("2025-12-29 15:00:00").cast("timestamp_ntz").alias("landed_at"),
        "transaction_id", "customer_id", "amount", "transaction_date", "merchant",
    )
    folder = str(tmp_path / "landing")
    write_landing_batches(bronze, folder)
    empty_txns = spark.createDataFrame([], "transaction_id string, customer_id string, amount double, "
                                           "transaction_date string, merchant string")
    empty_totals = spark.createDataFrame([], "customer_id string, transaction_date date, daily_total double")
    flow = BatchFlow(spark, str(tmp_path / "flow"))
    flow.run({"landing_folder": folder, "served_txns": empty_txns, "served_totals": empty_totals})
    got = sorted(map(tuple, flow.serving_totals().collect()))
    want = sorted(map(tuple, daily_totals(bronze).where(F.col("transaction_date").isNotNull()).collect()))
    assert got == want
    assert flow.finished()["bronze"].rows == 1600
