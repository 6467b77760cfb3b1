"""Show how the sources of each language differ in the terms they use.

Terms are counted by sorting: every task lists where words start in the text
buffer it was given, sorts these pointers by the words they point at and reads
a term's counts off each run of equal words.  No word is copied before its run
is known, so a shard costs a few numbers per word, whatever the words are.
Spark adds up the shards' counts.  A term's counts in all sources then fit in
one row, from which all differences follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import durable

MIN_DOCS = 30  # a term is kept for a language if so many of its documents have it
TOP_TERMS = 50
SMOOTHING = 5  # added to every count
SHARE_UNIT = 1_000_000_000  # shares are counted in billionths
# Text sorted at a time; a longer document is sorted by itself.
_SLICE_BYTES = 8 << 20
# Cells of a table of terms and sources compared at a time.
_CELLS = 1 << 21
_GROUP = ["lang", "source"]


class Terms(NamedTuple):
    """Runs of equal words in one slice of text: one entry per term and group of documents."""

    start: np.ndarray
    end: np.ndarray
    group: np.ndarray
    docs: np.ndarray
    count: np.ndarray


def _characters(windows: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes of each word as one number; zeros follow the end of the word."""
    # The first bytes of a number are its highest bits.
    keep = np.array([~np.uint64(0) << np.uint64(64 - 8 * n) if n else 0 for n in range(9)], np.uint64)
    return windows[at].astype(np.uint64) & keep[np.clip(left, 0, 8)]


def sort_pointers(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words between ``starts`` and ``ends`` and the number of the run of equal words each is in.

    A multikey quicksort that takes eight bytes for one character: words are
    sorted by it, and only runs that agree in it go on to the next.  Equal
    words stay in page order.
    """
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(text) + 1, ">u8", padded, 0, (1,))
    order, new_run = np.arange(len(starts)), np.zeros(len(starts), bool)
    new_run[:1] = True
    open_, depth = np.arange(len(starts)), 0
    while len(open_):
        words = order[open_]
        at = starts[words] + depth
        key = _characters(windows, np.minimum(at, len(text)), ends[words] - at)
        run = np.cumsum(new_run[open_])
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[open_], key = words[by], key[by]
        new_run[open_[1:]] |= (key[1:] != key[:-1])
        # A run of several words goes on unless all of them have ended.
        alone = new_run[open_] & np.append(new_run[open_[1:]], True)
        open_ = open_[~alone & (key & np.uint64(0xFF) != 0)]
        depth += 8
    return order, np.cumsum(new_run)


def find_terms(text: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Terms:
    """Count the terms of documents that lie one after another in ``text``, for each group of documents.

    Terms are runs of ASCII letters and characters beyond ASCII; ``text`` is
    lower-cased in place.
    """
    text[(text >= 0x41) & (text <= 0x5A)] |= 0x20
    inside = (text >= 0x80) | ((text >= 0x61) & (text <= 0x7A))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Neighbouring documents do not share a word.
    border = offsets[(offsets > 0) & (offsets < len(text))]
    first[border] = inside[border]
    last[border - 1] = inside[border - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Terms(none, none, none, none, none)
    order, run = sort_pointers(text, starts, ends)
    doc = np.searchsorted(offsets, starts[order], side="right") - 1
    new_doc = np.append(True, (run[1:] != run[:-1]) | (doc[1:] != doc[:-1]))
    by = np.lexsort((groups[doc], run))
    run, group, new_doc = run[by], groups[doc][by], new_doc[by]
    heads = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (group[1:] != group[:-1])))
    word = order[by][heads]
    return Terms(starts[word], ends[word], group[heads], np.add.reduceat(new_doc.astype(np.int64), heads),
                 np.diff(np.append(heads, len(run))))


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``_SLICE_BYTES``."""
    at = 0
    while at < len(offsets) - 1:
        to = max(int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, side="right")) - 1, at + 1)
        yield at, to
        at = to


def _count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*_GROUP, "term", "docs", "n"]
    for batch in batches:
        text = batch.column("text").cast(pa.large_string())
        of_doc = list(zip(*[batch.column(c).to_pylist() for c in _GROUP]))
        pairs = {pair: i for i, pair in enumerate(dict.fromkeys(of_doc))}
        groups = np.array([pairs[pair] for pair in of_doc])
        langs, sources = (pa.array([pair[i] for pair in pairs], pa.string()) for i in range(2))
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = text.buffers()[2]
        for at, to in _slices(offsets):
            if offsets[to] == offsets[at]:
                continue
            part = np.frombuffer(data, np.uint8)[offsets[at] : offsets[to]].copy()
            found = find_terms(part, offsets[at : to + 1] - offsets[at], groups[at:to])
            sizes = found.end - found.start
            ends = np.append(0, np.cumsum(sizes))
            letters = part[np.repeat(found.start - ends[:-1], sizes) + np.arange(ends[-1])]
            terms = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(found.group)), sources.take(pa.array(found.group)), terms, pa.array(found.docs), pa.array(found.count)], names)


def count_terms(docs: DataFrame) -> DataFrame:
    """Documents with each term and its occurrences: ``lang``, ``source``, ``term``, ``docs``, ``n``."""
    shards = docs.select(*_GROUP, "text").mapInArrow(_count_shard, "lang string, source string, term string, docs long, n long")
    # Shards are summed up already; brought together by term, they need not move again to be compared between sources.
    return shards.repartition("lang", "term").groupBy(*_GROUP, "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact at any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(SHARE_UNIT).cast("decimal(10,0)") * wide(count + SMOOTHING), wide(total + terms * SMOOTHING)) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source of a language, how far all others are from it, summed over the terms of a batch."""
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        shares = batch.column("shares")
        sizes = np.asarray(shares.value_lengths())
        flat, begin = np.asarray(shares.flatten()), np.append(0, np.cumsum(sizes))
        for lang in dict.fromkeys(langs):
            rows = np.flatnonzero(langs == lang)
            width = int(sizes[rows[0]])
            step = max(_CELLS // width, 1)
            for at in range(0, len(rows), step):
                table = flat[begin[rows[at : at + step], None] + np.arange(width)].T.copy()
                for i, own in enumerate(table):
                    apart = np.abs(table - own).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * width), pa.array([i] * width, pa.int32()), pa.array(np.arange(width, dtype=np.int32)), pa.array(apart)],
                        ["lang", "own", "other", "value"])


def compare_sources(docs: DataFrame, *, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and by which terms it stands out.

    ``docs`` has ``text``, ``lang`` and ``source``, where NULL counts as an
    empty text; other columns are ignored and repeated rows count each.  A language keeps the terms that ``min_docs`` of
    its documents have.  Each row is about one ``lang`` and ``source``: of
    ``part`` ``pair`` with the summed difference to another source as
    ``value``, or of ``part`` ``term`` with a term used more than in the
    language as a whole, up to rank ``top_terms``.  Ties are ranked by the
    item's bytes.  All values are whole billionths and exact.  The list of
    sources is the square root of the result in size, and is broadcast.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    per_term = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    kept = durable(per_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    in_groups = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select(*_GROUP).distinct().join(in_groups, _GROUP, "left").join(vocabulary, "lang", "left")
    groups = durable(groups.na.fill(0, ["total", "terms", "lang_total"]), "source-groups")
    per_lang = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.first("terms").alias("terms"),
        F.first("lang_total").alias("lang_total"))

    joined = kept.join(F.broadcast(per_lang), "lang")
    share_in = lambda s: _share(F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("terms"))
    shares = joined.select("lang", "term", "by_source", F.transform("sources", share_in).alias("shares"),
                           F.transform("sources", lambda s: s["source"]).alias("names"), _share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("usual"))

    apart = shares.select("lang", "shares").mapInArrow(_distances, "lang string, own int, other int, value long")
    apart = apart.groupBy("lang", "own", "other").agg(F.sum("value").alias("value"))
    names = per_lang.select("lang", F.posexplode("sources").alias("at", "s")).select("lang", "at", F.col("s.source").alias("name"))
    own = names.select("lang", F.col("at").alias("own"), F.col("name").alias("source"))
    other = names.select("lang", F.col("at").alias("other"), F.col("name").alias("item"))
    # Languages without kept terms have pairs as well, all at distance 0.
    pairs = own.join(other, "lang").where("own <> other").join(apart, ["lang", "own", "other"], "left").select(
        *_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = shares.select("lang", "term", "usual", F.inline(F.arrays_zip("names", "shares")), "by_source")
    terms = used.where((F.col("shares") > F.col("usual")) & F.map_contains_key("by_source", F.col("names"))).select(
        "lang", F.col("names").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("shares") - F.col("usual")).alias("value"))
    first = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(first))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top_terms))
