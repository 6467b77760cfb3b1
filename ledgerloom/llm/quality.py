"""Score the quality of documents with two classifiers that teach each other.

One classifier sees the words of a text, the other only its metadata: source,
language, length and layout.  Each knows how often a feature occurs in documents
of either label, and judges a document by the strongest and the average hints
among its features.  Both start from labelled documents.  In each round either
one labels the unlabelled documents it is sure about, and the other counts them
too.  Both are calibrated on labelled documents kept aside, and their odds are
combined.  Toxic documents are often well written, so toxicity is a target of its
own, and a document must pass on both.

Counting is all that learning takes, so every unlabelled document takes part, and
what reaches the driver depends on the number of features alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name
from ledgerloom.session import durable

# Features and calibration are learned from about this many labelled documents at most.
SAMPLE_DOCS = 12_000
# Unlabelled documents are dealt to so many rounds.
ROUNDS = 2
CONFIDENT = 0.95
MIN_SCORE = 0.5
# A feature must occur in so many labelled documents.
MIN_DOCS = 5
# Counts are evened out as if so many more documents had the feature as often as all have.
EVEN_OUT = 10
# A hint is strong if it changes the odds by a factor of e**STRONG.
STRONG = 3
TARGETS = ("good", "toxic")
_WORD = re.compile(r"[^\W\d_]+")
_NOTHING = ""  # a feature of every document and of no weight


def _features(text: str | None, source: str | None, lang: str | None) -> tuple[set[str], set[str]]:
    """What the text view and the metadata view see of a document."""
    text = text or ""
    words = text.split(" ")
    # Word endings tell prose from lists, symbols and shouting in any language.
    seen = {f"-{word[-3:]}" for word in words}
    seen.update(_WORD.findall(text.lower()))
    step = lambda n: int(2 * math.log2(n + 1))
    n = len(words)
    layout = {
        f"source {source}", f"lang {lang}", f"characters {step(len(text))}", f"words {step(n)}", f"letters a word {2 * len(text) // n}",
        f"words a line {step(n / (text.count(chr(10)) + 1))}", f"different words {10 * len(set(words)) // n}",
    }
    return seen, layout


class _Bag(NamedTuple):
    """Features of several documents, one document after another."""

    ids: np.ndarray
    starts: np.ndarray

    def hints(self, weight: np.ndarray) -> np.ndarray:
        """For every document the strongest hints for and against a label, the average, how many are strong, and a constant."""
        found = weight[self.ids]
        sizes = np.diff(np.append(self.starts, len(found)))
        how_many = lambda strong: np.log1p(np.add.reduceat(strong.astype(np.int64), self.starts))
        return np.column_stack((np.maximum.reduceat(found, self.starts), np.minimum.reduceat(found, self.starts), np.add.reduceat(found, self.starts) / sizes,
                                how_many(found > STRONG), how_many(found < -STRONG), np.ones(len(sizes))))

    def count(self, docs: np.ndarray, n_features: int) -> np.ndarray:
        """How many of the chosen documents have each feature."""
        return np.bincount(self.ids[np.repeat(docs, np.diff(np.append(self.starts, len(self.ids))))], minlength=n_features)


def _bags(docs: Iterable[tuple], number: dict[str, int]) -> tuple[_Bag, _Bag]:
    ids, starts = ([], []), ([], [])
    for doc in docs:
        for view, features in enumerate(_features(*doc)):
            starts[view].append(len(ids[view]))
            ids[view].append(0)
            ids[view].extend(number[f] for f in features if f in number)
    return tuple(_Bag(np.array(i, np.int64), np.array(s, np.int64)) for i, s in zip(ids, starts))


class _View(NamedTuple):
    weight: np.ndarray
    scale: np.ndarray


class _Judge(NamedTuple):
    """Two trained views of one target and its log odds before a document is read."""

    views: tuple[_View, _View]
    prior: float

    def log_odds(self, bags: tuple[_Bag, _Bag]) -> list[np.ndarray]:
        return [bag.hints(view.weight) @ view.scale for bag, view in zip(bags, self.views)]

    def chance(self, bags: tuple[_Bag, _Bag]) -> np.ndarray:
        return _chance(sum(self.log_odds(bags)) - self.prior)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def _scale(hints: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights that turn hints into log odds, by logistic regression."""
    scale = np.zeros(hints.shape[1])
    for _ in range(25):
        p = _chance(hints @ scale)
        slope = hints.T @ (p - label) + scale
        scale -= np.linalg.solve(hints.T @ (hints * (p * (1 - p))[:, None]) + np.eye(len(scale)), slope)
    return scale


def _judge(counts: np.ndarray, docs: np.ndarray, aside: tuple[_Bag, _Bag], label: np.ndarray, share: float) -> _Judge:
    """A judge from ``counts`` and ``docs`` by view and label, calibrated on the labelled documents kept ``aside``."""
    known = label >= 0
    views = []
    for (no, yes), (n_no, n_yes), bag in zip(counts, docs, aside):
        usual = EVEN_OUT * (no + yes) / max(n_no + n_yes, 1)
        weight = np.log((yes + usual + 1e-9) / (n_yes + EVEN_OUT)) - np.log((no + usual + 1e-9) / (n_no + EVEN_OUT))
        weight[0] = 0
        views.append(_View(weight, _scale(bag.hints(weight)[known], label[known])))
    return _Judge(tuple(views), math.log(share / (1 - share)))


def _majority(labels: DataFrame, column: str) -> Column:
    """The label most rows of a document give, NULL if they are even or give none."""
    mean = F.avg(F.when(F.col(column).isin(0, 1), F.col(column))) if column in labels.columns else F.lit(None).cast("double")
    return F.when(mean != 0.5, F.round(mean)).cast("int")


def _documents(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[batch.column(c).to_pylist() for c in ("text", "source", "lang")])


def _draw(salt: str) -> Column:
    """A number from 0 to 1 by the document's id, fine enough for any number of documents."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) / float(1 << 53)


def learn_quality(docs: DataFrame, labels: DataFrame, *, sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS) -> tuple[dict[str, int], dict[str, _Judge | float]]:
    """The numbers of all features known and, for each target, its judge, or its share if labels are of one kind only."""
    docs = docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")])
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(_majority(labels, "quality").alias("good"), _majority(labels, "toxic").alias("toxic"))
    known = durable(known.where("good is not null or toxic is not null"), "known-labels")
    size = known.agg(F.count(F.lit(1)).alias("n"), *[F.avg(t).alias(t) for t in TARGETS]).first()
    shares = {"good": 1.0 if size["good"] is None else size["good"], "toxic": size["toxic"] or 0.0}
    if not any(0 < share < 1 for share in shares.values()):
        return {}, shares
    chosen = F.broadcast(known.where(_draw("sample") < sample_docs / size["n"]))
    sample = durable(docs.join(chosen, "doc_id"), "quality-sample")

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(f for doc in _documents(batch) for view in _features(*doc) for f in view)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["feature", "n"])

    listed = sample.select("text", "source", "lang").mapInArrow(list_features, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    number = {_NOTHING: 0} | {r["feature"]: i for i, r in enumerate(listed.where(F.col("n") >= MIN_DOCS).orderBy("feature").collect(), 1)}
    width = len(number)
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [pa.ListArray.from_arrays(np.append(b.starts, len(b.ids)).astype(np.int32), b.ids) for b in _bags(_documents(batch), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("aside"), *[batch.column(t) for t in TARGETS], *lists], ["aside", *TARGETS, "said", "about"])

    # A fifth of the labelled documents is kept aside for calibration.
    coded = sample.withColumn("aside", _draw("aside") < 0.2).mapInArrow(code, "aside boolean, good int, toxic int, said array<long>, about array<long>").toArrow()

    def bags(rows: pa.Table) -> tuple[_Bag, _Bag]:
        columns = [rows.column(c).combine_chunks() for c in ("said", "about")]
        sizes = [np.asarray(c.value_lengths()).astype(np.int64) for c in columns]
        return tuple(_Bag(np.asarray(c.flatten()), np.cumsum(s) - s) for c, s in zip(columns, sizes))

    held, taught = coded.filter(coded["aside"]), coded.filter(pa.compute.invert(coded["aside"]))
    label_of = lambda rows, target: np.asarray(rows.column(target).fill_null(-1))
    learned = [t for t in TARGETS if 0 < shares[t] < 1 and len(set(label_of(held, t)) - {-1}) == 2]
    if not learned:
        return {}, shares
    held_bags, taught_bags = bags(held), bags(taught)
    # By target, view and label: documents with each feature, and documents in all.
    counts = np.array([[[bag.count(label_of(taught, t) == y, width) for y in (0, 1)] for bag in taught_bags] for t in learned])
    n_docs = np.array([[[(label_of(taught, t) == y).sum() for y in (0, 1)] for _ in taught_bags] for t in learned])
    for turn in range(rounds + 1):
        judges = [_judge(counts[i], n_docs[i], held_bags, label_of(held, t), shares[t]) for i, t in enumerate(learned)]
        if turn == rounds:
            break
        current = docs.sparkSession.sparkContext.broadcast(judges)

        def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, n = np.zeros(counts.shape, np.int64), np.zeros(n_docs.shape, np.int64)
            for batch in batches:
                read = _bags(_documents(batch), shared.value)
                for i, judge in enumerate(current.value):
                    sure = [np.where(p >= CONFIDENT, 1, np.where(p <= 1 - CONFIDENT, 0, -1)) for p in map(_chance, judge.log_odds(read))]
                    agreed = (sure[0] < 0) | (sure[1] < 0) | (sure[0] == sure[1])
                    for view, bag in enumerate(read):
                        for y in (0, 1):
                            # Each view learns what the other one is sure about.
                            lesson = agreed & (sure[1 - view] == y)
                            found[i, view, y] += bag.count(lesson, width)
                            n[i, view, y] += lesson.sum()
            every = np.concatenate((n.ravel(), found.ravel()))
            at = np.flatnonzero(every)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(every[at])], ["at", "n"])

        dealt = docs.join(chosen, "doc_id", "left_anti").where(F.floor(_draw("round") * rounds) == turn)
        more = dealt.select("text", "source", "lang").mapInArrow(teach, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        every = np.bincount(np.asarray(more["at"]), np.asarray(more["n"]), n_docs.size + counts.size).astype(np.int64)
        n_docs = n_docs + every[: n_docs.size].reshape(n_docs.shape)
        counts = counts + every[n_docs.size :].reshape(counts.shape)
    return number, shares | dict(zip(learned, judges))


def score_quality(docs: DataFrame, labels: DataFrame, *, score: str = "score", **options) -> DataFrame:
    """``docs`` with a ``score`` from 0 (poor or toxic) to 1 (good and harmless) for every document.

    The score is the chance that the document is good or the chance that it is
    not toxic, whichever is lower.  ``labels`` has ``doc_id``, ``quality`` (0
    or 1) and, if known, ``toxic`` (0 or 1); NULLs are ignored and of
    contradicting labels the majority counts.  A NULL text is scored as an
    empty one, and repeated rows are scored each.  With labels of one kind only,
    or none, nothing can be learned and every chance is the share of such labels
    (good and not toxic without labels).  A column named as ``score`` is replaced.
    """
    number, judges = learn_quality(docs, labels, **options)
    shared = docs.sparkSession.sparkContext.broadcast((number, judges))

    @F.arrow_udf("double")
    def judge(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        number, judges = shared.value
        bags = _bags(zip(text.to_pylist(), source.to_pylist(), lang.to_pylist()), number)
        chance = {t: j.chance(bags) if isinstance(j, _Judge) else np.full(len(text), float(j)) for t, j in judges.items()}
        return pa.array(np.minimum(chance["good"], 1 - chance["toxic"]))

    return docs.withColumn(score, judge(*[F.col(c).cast("string") for c in ("text", "source", "lang")]))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, *, min_score: float = MIN_SCORE, **options) -> DataFrame:
    """``docs`` without the poor and the toxic documents, which score below ``min_score``, with the same columns."""
    score = free_name(docs, "_score")
    return score_quality(docs, labels, score=score, **options).where(F.col(score) >= min_score).drop(score)
