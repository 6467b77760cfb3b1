"""Streams over hand-built files: out-of-order delivery, retraction of NaN, restarts."""

from datetime import date, datetime

from ledgerloom.operators.arrival import pick_by_arrival
from ledgerloom.schemas import BRONZE_SCHEMA
from ledgerloom.streaming import serving_stream
from ledgerloom.streaming.serving_stream import DailyTotalsStream, RawServingStream, bronze_stream

TOTALS = "customer_id string, transaction_date date, daily_total double"
SERVED = "transaction_id string, customer_id string, amount double, transaction_date string, merchant string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_totals_stream_keeps_first_arrival_whatever_the_delivery_order(spark, tmp_path):
    early, late = datetime(2024, 10, 1, 8), datetime(2024, 10, 1, 9)
    # The later-landed file is delivered first; it carries a NaN copy of T1 and a fresh T2.
    later_file = [
        ("b.csv", 0, late, "T1", "C1", float("nan"), "2024-10-01T07:00:00Z", "A"),
        ("b.csv", 1, late, "T2", "C1", 5.0, "2024-10-01T07:30:00Z", "A"),
        ("b.csv", 2, late, None, "C2", 1.0, "2024-10-02T07:30:00Z", "A"),
    ]
    earlier_file = [
        ("a.csv", 0, early, "T1", "C9", 10.0, "2024-10-03T07:00:00Z", "A"),
        ("a.csv", 1, early, "T3", "C1", 2.5, "2024-10-01T07:10:00Z", "A"),
        ("a.csv", 2, early, None, "C2", 4.0, "2024-10-02T06:00:00Z", "A"),
    ]
    folder, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    served = spark.createDataFrame([("C1", date(2024, 9, 1), 1.0)], TOTALS)
    job = DailyTotalsStream(spark, str(tmp_path / "out"), served)
    _rows(spark, later_file).coalesce(1).write.mode("append").parquet(folder)
    job.start(bronze_stream(spark, folder), ckpt).awaitTermination()
    _rows(spark, earlier_file).coalesce(1).write.mode("append").parquet(folder)
    job.start(bronze_stream(spark, folder), ckpt).awaitTermination()
    got = {(r[0], r[1]): r[2] for r in job.table().collect()}
    assert got == {
        ("C1", date(2024, 9, 1)): 1.0,
        ("C1", date(2024, 10, 1)): 7.5,
        ("C9", date(2024, 10, 3)): 10.0,
        ("C2", date(2024, 10, 2)): 4.0,
    }


def test_raw_serving_stream_latest_copy_wins(spark, tmp_path):
    t1, t2 = datetime(2024, 10, 1, 8), datetime(2024, 10, 1, 9)
    folder, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    served = spark.createDataFrame([("T0", "C0", 1.0, "x", "A"), ("T1", "C1", 1.0, "x", "A")], SERVED)
    job = RawServingStream(spark, str(tmp_path / "out"), served)
    _rows(spark, [("b.csv", 0, t2, "T1", None, 3.0, "y", None)]).write.mode("append").parquet(folder)
    job.start(bronze_stream(spark, folder), ckpt).awaitTermination()
    _rows(spark, [("a.csv", 0, t1, "T1", "C1", 2.0, "z", "B"), ("a.csv", 1, t1, None, "C5", 2.0, "z", "B")]).write.mode(
        "append").parquet(folder)
    job.start(bronze_stream(spark, folder), ckpt).awaitTermination()
    got = {r[0]: tuple(r[1:]) for r in job.table().collect()}
    assert got == {"T0": ("C0", 1.0, "x", "A"), "T1": (None, 3.0, "y", None)}
    assert job.null_ids_dropped() == 1


def test_batch_compares_only_repeated_ids(spark, monkeypatch):
    landed = datetime(2024, 10, 1, 8)
    ids = ["T1", "T2", "T1", None, "T3", None, "T1"]
    rows = _rows(spark, [(f"{'ba'[i % 2]}.csv", i, landed, t, f"C{i}", 1.0, "x", "A") for i, t in enumerate(ids)])
    compared = []

    def pick(df, **options):
        compared.append(sorted(str(r["transaction_id"]) for r in df.collect()))
        return pick_by_arrival(df, **options)

    monkeypatch.setattr(serving_stream, "pick_by_arrival", pick)
    for limit in (serving_stream.BROADCAST_KEYS, 0):
        monkeypatch.setattr(serving_stream, "BROADCAST_KEYS", limit)
        for last, want in ((True, {"C1", "C4", "C5", "C6"}), (False, {"C0", "C1", "C3", "C4"})):
            with serving_stream._picked(rows, last=last) as picked:
                got = [r["customer_id"] for r in picked.collect()]
                assert len(got) == 4 and set(got) == want
    assert compared == 2 * [["None", "None", "T1", "T1", "T1"]] + 2 * [sorted(map(str, ids))]


def test_serving_rows_are_moved_before_they_are_sorted(spark, tmp_path):
    folder = str(tmp_path / "in")
    _rows(spark, [("a.csv", 0, datetime(2024, 10, 1, 8), "T1", "C1", 2.0, "z", "B")]).write.parquet(folder)
    job = RawServingStream(spark, str(tmp_path / "out"), spark.createDataFrame([], SERVED))
    job.start(bronze_stream(spark, folder), str(tmp_path / "ckpt")).awaitTermination()
    plan = job.table()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_totals_stream_writes_few_files_per_day(spark, tmp_path):
    landed = datetime(2024, 10, 3, 8)
    rows = [("a.csv", i, landed, f"2024100{1 + i % 2}{i:06d}", f"C{i % 3}", 1.0, "2024-10-01T07:00:00Z", "A") for i in range(200)]
    _rows(spark, rows).repartition(4).write.parquet(str(tmp_path / "in"))
    job = DailyTotalsStream(spark, str(tmp_path / "out"), spark.createDataFrame([], TOTALS))
    job.start(bronze_stream(spark, str(tmp_path / "in")), str(tmp_path / "ckpt")).awaitTermination()
    days = sorted((tmp_path / "out/kept").glob("**/_id_day=*"))
    assert [len(list(day.glob("*.parquet"))) for day in days] == [1, 1]
    assert sorted(r["daily_total"] for r in job.table().collect()) == [66.0, 67.0, 67.0]
