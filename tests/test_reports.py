"""Queries without an exact SQL statement: brute force, allowed error and held-out accuracy."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from datafolders import data_root
from ledgerloom.operators import cleaning
from ledgerloom.operators.anomaly import score_amounts
from ledgerloom.plans import reports, synthetic
from ledgerloom.sources.tables import read_table, table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nan_poisoned_totals_brute_force(spark, folder):
    d = str(data_root() / folder)
    clean = brute.connect(d).execute(cleaning.CLEAN_TRANSACTIONS_SQL).fetchall()
    groups = defaultdict(list)
    for _, customer, amount, day, _ in clean:
        groups[(customer, day)].append(amount)
    want = {}
    for key, amounts in groups.items():
        nans = [a for a in amounts if math.isnan(a)]
        if nans:
            nums = [a for a in amounts if not math.isnan(a)]
            want[key] = (len(nans), len(nums), round(sum(nums), 2) if nums else None)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.nan_poisoned_totals(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (n, o, t) in want.items():
        assert got[k][:2] == (n, o)
        assert (t is None and got[k][2] is None) or abs(got[k][2] - t) <= 0.0100001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_ten_percent(spark, folder):
    d = str(data_root() / folder)
    exact = dict(
        brute.connect(d).execute(
            f"WITH c AS ({cleaning.CLEAN_TRANSACTIONS_SQL}) SELECT transaction_date, count(DISTINCT customer_id) "
            "FROM c WHERE transaction_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r[0]: r[1] for r in reports.approx_distinct_customers_per_day(spark, d).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    d = str(data_root() / folder)
    rows = brute.connect(d).execute(
        f"WITH c AS ({cleaning.CLEAN_TRANSACTIONS_SQL}) SELECT merchant, amount FROM c WHERE NOT isnan(amount)"
    ).fetchall()
    by_merchant = defaultdict(list)
    for m, a in rows:
        by_merchant[m].append(a)
    got = {r["merchant"]: r for r in reports.approx_amount_quantiles(spark, d).collect()}
    assert got.keys() == by_merchant.keys()
    for m, amounts in by_merchant.items():
        amounts.sort()
        n = len(amounts)
        assert got[m]["n_rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[m][col]
            lo = sum(1 for a in amounts if a < v) + 1
            hi = sum(1 for a in amounts if a <= v)
            assert v in amounts
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_is_a_reproducible_sub_multiset(spark, sf001):
    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    n = bronze.count()
    a = reports.sample_rows_per_file(spark, sf001)
    rows_a = Counter(tuple(r) for r in a.collect())
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(sum(rows_a.values()) - 0.01 * n) <= 5 * sd
    all_rows = Counter(tuple(r) for r in bronze.collect())
    assert all(all_rows[r] >= c for r, c in rows_a.items())
    from ledgerloom.operators.sketches import sample_rows

    again = Counter(tuple(r) for r in sample_rows(bronze.repartition(5), 0.01, seed=7).collect())
    assert again == rows_a


def test_pooled_merchants_follow_the_pool_rule(spark, sf001):
    events = read_table(spark, table_path(sf001, "events"))
    got = synthetic.inject_invalid_merchants_pool(spark, sf001).join(events, "event_id")
    rows = got.select("event_id", "merchant", "event_type").collect()
    per_k = defaultdict(lambda: [0, 0.0, 0.0])
    for r in rows:
        k = (r["event_id"] % 400) // 40 + 1
        p = k / (5 + k)
        if r["merchant"] == "???INVALID###":
            per_k[k][0] += 1
        else:
            assert r["merchant"] == (r["event_type"].upper() if r["event_type"] is not None else None)
        per_k[k][1] += p
        per_k[k][2] += p * (1 - p)
    hits = sum(v[0] for v in per_k.values())
    expected = sum(v[1] for v in per_k.values())
    assert abs(hits - expected) <= 0.03 * expected
    for k, (h, e, var) in per_k.items():
        assert abs(h - e) <= 5 * math.sqrt(var), k
    from ledgerloom.operators.faults import pooled_invalid_merchants

    other = events.repartition(7).select("event_id", pooled_invalid_merchants(40, 42).alias("merchant"))
    assert sorted(tuple(r) for r in other.collect()) == sorted((r["event_id"], r["merchant"]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_anomaly_scores_find_thousandfold_outliers_held_out(spark, folder):
    bronze = read_table(spark, table_path(str(data_root() / folder), "txn_bronze"))
    in_fit = F.xxhash64("source_file") % 2 == 0
    scored = score_amounts(bronze.where(~in_fit), history=bronze.where(in_fit)).collect()
    # Every 90th row of a file is a thousandfold outlier; other rows lie in 5-500.
    positives = [r for r in scored if r["amount"] is not None and r["amount"] > 0 and not math.isnan(r["amount"])]
    truth = {(r["source_file"], r["row_idx"]) for r in positives if r["row_idx"] % 90 == 0 and r["amount"] >= 5000}
    flagged = {(r["source_file"], r["row_idx"]) for r in positives if r["is_anomaly"]}
    assert truth and len(truth & flagged) >= 0.95 * len(truth)
    assert len(flagged - truth) <= 0.01 * len(positives)
    assert all(r["is_anomaly"] for r in scored if r["amount"] is not None and r["amount"] <= 0)


def test_sample_groups_only_rows_that_may_be_drawn(spark, monkeypatch):
    from ledgerloom.operators import sketches

    rows = spark.range(3000).selectExpr("'f' as source_file", "id as row_idx", "if(id = 7, 150, if(id % 10 = 0, 4, 1)) as n")
    table = rows.selectExpr("source_file", "row_idx", "explode(sequence(1, n)) as copy").drop("copy")
    copies = sketches.expand_copies(sketches.count_copies(table), "n_copies", index="copy")
    want = copies.where(sketches.uniform_draw(3, copies["source_file"], copies["row_idx"], copies["copy"]) < 0.05).select(*table.columns)
    grouped = []
    monkeypatch.setattr(sketches, "count_copies", lambda df, count=sketches.count_copies: grouped.append(df) or count(df))
    for limit in (sketches.BROADCAST_HASHES, 0):
        monkeypatch.setattr(sketches, "BROADCAST_HASHES", limit)
        assert Counter(sketches.sample_rows(table, 0.05, seed=3).collect()) == Counter(want.collect())
        assert 0 < grouped[-1].distinct().count() < 300
