"""The quality classifier on labelled documents that it has not seen, and on odd rows."""

import random

from pyspark.sql import functions as F

from datafolders import data_root
from ledgerloom.llm import jobs, quality

DOCS = "doc_id long, text string, source string, lang string, _score int, score string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "en", 0, "x") for i, t in enumerate(texts)], DOCS)


def test_held_out_labels_of_real_documents(spark):
    folder = data_root() / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    scored = quality.score_quality(docs, labels.where(~unseen)).select("doc_id", "score").join(labels.where(unseen), "doc_id")
    kept = F.avg((F.col("score") >= quality.MIN_SCORE).cast("int"))
    shares = {(r["quality"], r["toxic"]): r["kept"] for r in scored.groupBy("quality", (F.col("quality") * F.col("toxic")).alias("toxic")).agg(kept.alias("kept")).collect()}
    assert shares[1, 0] > 0.97
    assert shares[0, 0] < 0.03 and shares[1, 1] < 0.1


def test_each_view_learns_from_the_other(spark):
    rng = random.Random(2)
    # Labelled texts are few; the unlabelled ones use words that no labelled text has with the same clear layout.
    good = lambda words: " ".join(rng.choices(words, k=60))
    poor = lambda words: "\n".join(rng.choices(words, k=60))
    texts = [good(["sand", "river", "moss"]) if i % 2 else poor(["cheap", "deal", "click"]) for i in range(200)]
    texts += [good(["reed", "moss"]) if i % 2 else poor(["bargain", "deal"]) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    got = quality.score_quality(_docs(spark, texts), labels).collect()
    assert all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in got)


def test_odd_rows_labels_and_columns(spark, tmp_path):
    texts = [None, "", "a", "a", "x " * 100_000, "\n" * 9]
    labels = spark.createDataFrame([(0, 1, None), (0, 0, 2), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    docs = _docs(spark, texts).union(_docs(spark, texts))
    for known in (labels, labels.limit(0), labels.select("doc_id", "quality")):
        kept = quality.drop_poor_documents(docs, known)
        assert kept.columns == docs.columns and kept.count() == 12
    for name, rows in (("documents", docs.limit(0)), ("labels", labels)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.document_quality(spark, str(tmp_path))
    assert got.columns == ["doc_id", "score", "kept"] and got.count() == 0
