"""The package's operators bound to the tables of one data folder.

Each job takes the session and the folder, reads whole tables and returns one
row per document, page or vector; texts are reported by their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    decontaminate,
    embedding_dedup,
    host_trust,
    html_extract,
    language,
    license_scan,
    line_templates,
    mixing,
    quality,
    simhash,
    source_audit,
    token_model,
    whitening,
)
from ledgerloom.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings of the same label."""
    return embedding_dedup.similar_vectors(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's target."""
    taken = mixing.draw_copies(_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_extract.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document repeats benchmark passages, with a digest of the items found."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), count_as="n_dropped")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score_quality(docs, _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= quality.MIN_SCORE).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.learn_languages(docs.where(~held_out))
    predicted = language.predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "quoted")), ",").alias("labels"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every web page may be used, by rule or by the trust in its host."""
    return host_trust.judge_pages(_table(spark, data_dir, "pages"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the leading components of all, each scaled to variance one.

    ``deviation`` is NULL where it exceeds the range of a long.
    """
    vectors = whitening.complete_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit_whitening(vectors)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(v) / model.total_variance) for v in model.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms mark each source."""
    return source_audit.compare_sources(_table(spark, data_dir, "documents")).select("lang", "source", "part", "item", "value", "rank")


def token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a language model learned from six sevenths of them; the rest is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = token_model.learn_tokens(docs.where(~held_out))
    return token_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
