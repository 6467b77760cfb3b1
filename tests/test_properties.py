"""Properties: the date rule against a plain-Python version, idempotent upserts, zone independence."""

import math
import re
from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import _norm
from ledgerloom.functions.dates import parse_mixed_date
from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.operators.serving import upsert_transactions
from ledgerloom.operators.totals import daily_totals
from ledgerloom.sources.tables import read_table, table_path

_ISO = re.compile(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})")
_SLASH = re.compile(r"\s*(\d{1,2})/(\d{1,2})/(\d{4})")
_SPACE = " \t\n\x0b\f\r"


def python_day(text):
    """The date rule written with the standard library, for comparison."""
    if text is None:
        return None
    for pattern, order in ((_ISO, "ymd"), (_SLASH, "dmy")):
        stripped = text.lstrip(_SPACE)
        m = pattern.match(text) if text[: len(text) - len(stripped)].strip(_SPACE) == "" else None
        if m:
            parts = dict(zip(order, (int(g) for g in m.groups())))
            try:
                if parts["y"] >= 1:
                    return date(parts["y"], parts["m"], parts["d"])
            except ValueError:
                pass
    return None


pieces = st.sampled_from(["2024", "0024", "12", "1", "31", "30", "29", "02", "2", "13", "00", "-", "/", " ", "\t", "T",
                          "Z", "junk", ":", "10", "2023", "9999", "01", "2025"])
texts = st.lists(pieces, min_size=0, max_size=8).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_date_rule_matches_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    assert got == [python_day(t) for t in batch]


def _bag(df):
    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


def test_upsert_is_idempotent(spark, sf001):
    served = read_table(spark, table_path(sf001, "served_txns")).select(
        "transaction_id", "customer_id", "amount", "transaction_date", "merchant")
    bronze = read_table(spark, table_path(sf001, "txn_bronze")).where(F.col("transaction_id").isNotNull())
    once = upsert_transactions(served, bronze)
    twice = upsert_transactions(once, bronze)
    assert _bag(once) == _bag(twice)


def test_totals_do_not_depend_on_session_zone(spark, sf001):
    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    before = _bag(daily_totals(bronze))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = _bag(daily_totals(bronze))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_totals_add_up_to_clean_amounts(spark, sf001):
    bronze = read_table(spark, table_path(sf001, "txn_bronze"))
    sums, poisoned = Counter(), set()
    for r in clean_transactions(bronze).select("customer_id", "transaction_date", "amount").collect():
        key = (r[0], r[1])
        if math.isnan(r[2]):
            poisoned.add(key)
        sums[key] += r[2]
    totals = {(r[0], r[1]): r[2] for r in daily_totals(bronze).collect()}
    assert totals.keys() == sums.keys()
    assert {k for k, v in totals.items() if math.isnan(v)} == poisoned
    finite = [k for k in totals if k not in poisoned]
    assert math.isclose(sum(totals[k] for k in finite), sum(sums[k] for k in finite), abs_tol=0.005 * len(finite))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10_000)), min_size=1, max_size=300,
                unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 9))
def test_numbering_matches_python(spark, rows, partitions):
    from ledgerloom.operators.sequence import number_rows, number_within_groups

    df = spark.createDataFrame(rows, "g string, k long")
    got = {(r["g"], r["k"]): r["idx"] for r in number_within_groups(df, ["g"], ["k"], name="idx",
                                                                     partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g)):
            want[(g, k)] = i
    assert got == want
    order = sorted(rows, key=lambda r: ("" if r[0] is None else "1" + r[0], r[1]))
    seq = {(r["g"], r["k"]): r["seq"] for r in number_rows(df, ["g", "k"], partitions=partitions).collect()}
    assert [seq[r] for r in order] == list(range(1, len(rows) + 1))


def test_copies_are_counted_and_expanded_in_chunks(spark):
    from ledgerloom.operators.copies import count_copies, expand_copies

    # Made-up rows: one row with many identical copies, NULLs and a NaN.
    rows = [("f", 1, None, float("nan"))] * 7 + [("f", 2, "x", 1.0)] * 2 + [("g", 1, "y", None)]
    df = spark.createDataFrame(rows, "source_file string, row_idx int, v string, a double")
    counted = count_copies(df)
    assert sorted((r["source_file"], r["row_idx"], r["n_copies"]) for r in counted.collect()) == [
        ("f", 1, 7), ("f", 2, 2), ("g", 1, 1)]
    expanded = expand_copies(counted, "n_copies", chunk=2, index="copy").collect()
    assert Counter((r["source_file"], r["row_idx"]) for r in expanded) == Counter(
        {("f", 1): 7, ("f", 2): 2, ("g", 1): 1})
    assert sorted(r["copy"] for r in expanded if r["row_idx"] == 1 and r["source_file"] == "f") == list(range(1, 8))
