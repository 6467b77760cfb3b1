"""Landing files: parse, validation and quarantine against a line-by-line csv-module parse."""

from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from compare import _norm
from datafolders import data_root
from ledgerloom.plans import loads
from ledgerloom.schemas import BRONZE_SCHEMA
from ledgerloom.sources import landing


def _rows(df) -> Counter:
    return Counter(tuple(_norm(v, 6) for v in r) for r in df)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_csv_module(spark, folder):
    data_dir = str(data_root() / folder)
    lines = pd.read_parquet(f"{data_dir}/landing_lines.parquet")
    expected = brute.parse_lines(lines)
    got = loads.ingest_landing_to_bronze(spark, data_dir)
    assert got.columns == expected.column_names
    assert _rows(tuple(r) for r in got.collect()) == _rows(brute.rows(expected))


def test_parse_edge_lines(spark):
    # Made-up landing lines covering each permissive-parse rule.
    lines = [
        "transaction_id,customer_id,amount,timestamp,merchant",
        "1,,5.0,2024-01-01T00:00:00Z,A",
        "2,C1,abc,2024-01-01T00:00:00Z,A",
        "3,C1,7",
        "",
        "4,C1,8,2024-01-01T00:00:00Z,A,extra",
        '5,"",9,x,A',
        "6, ,9,x,A",
        '7,C1,NaN,x,"A, INC"',
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, datetime(2024, 1, 1), l) for i, l in enumerate(lines)],
        "file_name string, line_no int, file_modified timestamp_ntz, line string",
    )
    rows = {r["transaction_id"]: r for r in landing.parse_landing_lines(df).collect()}
    assert rows["1"]["customer_id"] is None and rows["1"]["row_idx"] == 0
    assert rows["2"]["amount"] is None and rows["2"]["merchant"] == "A"
    assert rows["3"]["transaction_date"] is None and rows["3"]["merchant"] is None
    assert rows["4"]["row_idx"] == 3 and rows["4"]["merchant"] == "A"
    assert rows["5"]["customer_id"] is None
    assert rows["6"]["customer_id"] == " "
    assert rows["7"]["merchant"] == "A, INC" and rows["7"]["amount"] != rows["7"]["amount"]
    reasons = {r["line_no"]: r["reason"] for r in landing.quarantine_malformed_lines(df).collect()}
    assert reasons == {3: "bad_amount", 4: "field_count", 5: "empty", 6: "field_count"}


def test_spaces_around_amounts(spark):
    # Made-up amounts: the value read, then whether quarantine and validation call it bad.
    cases = {" 5": (5.0, 0, 1), "\t5 ": (5.0, 0, 1), " NaN": ("NaN", 0, 1), "NaN": ("NaN", 0, 0), "  ": (None, 1, 1), "5 5": (None, 1, 1), "-1.5": (-1.5, 0, 0)}
    lines = [(f"{i}.csv", n, datetime(2024, 1, 1), text) for i, amount in enumerate(cases)
             for n, text in ((1, brute.HEADER), (2, f"1,C1,{amount},2024-01-01T00:00:00Z,A"))]
    df = spark.createDataFrame(lines, "file_name string, line_no int, file_modified timestamp_ntz, line string")
    read = {r["source_file"]: r["amount"] for r in landing.parse_landing_lines(df).collect()}
    quarantined = {r["file_name"] for r in landing.quarantine_malformed_lines(df).collect()}
    bronze = spark.createDataFrame([], "source_file string")
    bad = {r["file_name"]: r["n_bad_lines"] for r in landing.validate_landing_files(df, bronze).collect()}
    for i, want in enumerate(cases.values()):
        name = f"{i}.csv"
        assert (_norm(read[name], 6), int(name in quarantined), bad[name]) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_validation_match_csv_module(spark, folder):
    data_dir = str(data_root() / folder)
    lines = pd.read_parquet(f"{data_dir}/landing_lines.parquet")
    body = lines[lines.line_no > 1]
    want = Counter(
        (r.file_name, r.line_no, r.line, brute.malformed(r.line, " \t"))
        for r in body.itertuples(index=False)
        if brute.malformed(r.line, " \t")
    )
    got = Counter(tuple(r) for r in loads.quarantine_malformed_lines(spark, data_dir).collect())
    assert got == want

    loaded = set(pd.read_parquet(f"{data_dir}/txn_bronze.parquet", columns=["source_file"]).source_file)
    want_files = {}
    for name, grp in lines.groupby("file_name"):
        first = grp[grp.line_no == 1].line
        data = grp[(grp.line_no > 1) & (grp.line != "")]
        want_files[name] = (
            bool(len(first)) and first.iloc[0] == brute.HEADER,
            len(grp),
            len(data),
            sum(1 for l in data.line if brute.malformed(l)),
            name in loaded,
        )
    got_files = {r[0]: tuple(r[1:]) for r in loads.validate_landing_files(spark, data_dir).collect()}
    assert got_files == want_files


def test_export_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up raw rows with the values a CSV round trip tends to damage.
    rows = [
        ("b1.csv", 0, "1", " ", float("nan"), " 2024-01-01", "A, \"quoted\" INC"),
        ("b1.csv", 1, "2", "C1", -5.0, "01/01/2024 10:00", "x" * 3000),
        ("b2.csv", 0, "3", None, None, None, "two\nlines"),
    ]
    df = spark.createDataFrame(
        [(f, i, datetime(2024, 1, 1), *rest) for f, i, *rest in rows],
        "source_file string, row_idx int, landed_at timestamp_ntz, transaction_id string, customer_id string, "
        "amount double, transaction_date string, merchant string",
    )
    folder = str(tmp_path / "landing")
    landing.write_landing_batches(df, folder)
    back = landing.read_exported_batches(spark, folder)
    got = _rows(tuple(r[:2]) + tuple(r[3:]) for r in back.select(*[c for c in back.columns]).collect())
    want = _rows((f, i, *rest) for f, i, *rest in rows)
    assert got == want


def test_long_quoted_field_and_number_texts(spark):
    # Made-up lines: a merchant of 100,000 characters, and amounts that only Java calls numbers.
    long = f'1,C10001,5.00,2024-10-01T00:00:00Z,"{"a,b" * 33_333}"'
    assert spark.range(1).select(landing.field_count(F.lit(long)).alias("n")).first()["n"] == 5
    texts = ["12f", "5d", "0x1p3", "7.50", "-3", "NaN"]
    rows = spark.createDataFrame([(i, f"1,C10001,{t},2024-10-01T00:00:00Z,X") for i, t in enumerate(texts)], "i int, line string")
    got = [r["a"] for r in rows.select("i", landing.parse_line(F.col("line"))["amount"].alias("a")).orderBy("i").collect()]
    assert got[:5] == [None, None, None, 7.5, -3.0] and got[5] != got[5]


def test_folder_of_csv_files_is_loaded_and_never_overwritten(spark, tmp_path):
    from ledgerloom.plans.loads import ingest_landing_folder

    folder = tmp_path / "landing"
    folder.mkdir()
    header = "transaction_id,customer_id,amount,timestamp,merchant"
    # Rows made up for this test.
    (folder / "a.csv").write_text(f'{header}\n1,C10001,5.00,2024-10-01T00:00:00Z,"A, B"\n2,,x,,\n')
    (folder / "b.csv").write_text(f"{header}\n3,C10002,7.50,01/10/2024 10:00,STORE_23\n")
    rows = ingest_landing_folder(spark, str(folder), str(tmp_path / "bronze")).orderBy("source_file", "row_idx").collect()
    assert [(r["source_file"], r["row_idx"], r["transaction_id"], r["customer_id"], r["amount"], r["merchant"]) for r in rows] == [
        ("a.csv", 0, "1", "C10001", 5.0, "A, B"), ("a.csv", 1, "2", None, None, None), ("b.csv", 0, "3", "C10002", 7.5, "STORE_23")]
    with pytest.raises(ValueError, match="refusing"):
        ingest_landing_folder(spark, str(folder), str(folder))
    assert (folder / "a.csv").exists()


def test_large_landing_file_is_read_in_blocks(spark, tmp_path):
    from ledgerloom.plans.loads import ingest_landing_folder

    folder = tmp_path / "landing"
    folder.mkdir()
    # Rows made up for this test; one has a stray quote, and blank lines stand between them.
    lines = [f'{i},C{i},{i}.5,2024-10-01T00:00:00Z,{chr(34) if i == 7 else ""}SHOP {i}' for i in range(5000)]
    (folder / "large.csv").write_text("\n  \nany header\n" + "\n\n".join(lines[:2500]) + "\n \t\n" + "\r\n".join(lines[2500:]))
    (folder / "none.csv").write_text("\n")
    (folder / "only header.csv").write_text("1,C1,5,x,A")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(folder / "large.csv")).rdd.getNumPartitions() > 5
        rows = ingest_landing_folder(spark, str(folder), str(tmp_path / "bronze")).orderBy("row_idx").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["source_file"] for r in rows} == {"large.csv"}
    assert [(r["row_idx"], r["transaction_id"], r["amount"]) for r in rows] == [(i, str(i), i + 0.5) for i in range(5000)]
    assert all(r["merchant"] == f"SHOP {i}" for i, r in enumerate(rows) if i != 7)


def test_writer_options_reach_the_format(spark, tmp_path):
    from ledgerloom.sources.tables import write_table

    # The path travels as an option, as the table name of a keyed store would.
    target = str(tmp_path / "out")
    assert write_table(spark.range(3), fmt="csv", options={"path": target, "header": "true"}) == 3
    assert spark.read.option("header", "true").csv(target).columns == ["id"]


def test_exported_batches_are_read_once(spark, tmp_path):
    landed = datetime(2024, 10, 1, 8)
    rows = [(f"{name}.csv", i, landed, f"T{i}", "C1", float(i), "2024-10-01", "two\nlines") for name in "ab" for i in range(20)]
    landing.write_landing_batches(spark.createDataFrame(rows, BRONZE_SCHEMA), str(tmp_path / "out"))
    back = landing.read_exported_batches(spark, str(tmp_path / "out"))
    assert back._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert sorted((r["source_file"], r["row_idx"], r["transaction_id"], r["merchant"]) for r in back.collect()) == sorted(
        (r[0], r[1], r[3], r[7]) for r in rows)
