"""Tell the language of documents, word by word, with a linear-chain conditional random field.

Each word has a score per language from its affixes, letter trigrams and
itself; transition scores say how readily text switches language.  Forward and
backward messages give every word's language probabilities, so a text that
mixes languages is split among them; a document gets the language with the
largest share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name

UNKNOWN = "und"
# The model is fitted on passages of about this many documents per language at most.
SAMPLE_DOCS = 400
PASSAGES = 6
PASSAGE_WORDS = 24
STEPS = 40
_WORD = re.compile(r"[^\W\d_]+")
# Words scored together, and distinct words remembered, per task; both only bound memory.
_AT_ONCE = 1_000_000
_REMEMBERED = 500_000


class Model(NamedTuple):
    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray  # one row per feature, the last for words without any
    transitions: np.ndarray


def word_features(word: str) -> list[str]:
    """The word itself, its affixes and its letter trigrams."""
    marked = f"^{word}$"
    return [f"={word}", *(marked[: k + 1] for k in (1, 2, 3)), *(marked[-k - 1 :] for k in (1, 2, 3)),
            *(f"~{marked[i : i + 3]}" for i in range(len(marked) - 2))]


def _messages(emit: np.ndarray, move: np.ndarray, counts: np.ndarray, starts: np.ndarray):
    """Word marginals of many chains at once.

    ``emit`` holds the chains word by word: first the first words of all
    chains, longest chain first, then all second words, and so on; ``counts``
    is the number of chains that reach each position and ``starts`` its first
    row.  Also returns the backward messages.
    """
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    last = None
    for n, at in zip(counts.tolist(), starts.tolist()):
        now = emit[at : at + n] if last is None else (last[:n] @ move) * emit[at : at + n]
        last = forward[at : at + n] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(counts) - 2, -1, -1):
        n, at = counts[t + 1], starts[t + 1]
        back = (emit[at : at + n] * backward[at : at + n]) @ move.T
        backward[starts[t] : starts[t] + n] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), forward, backward


def fit(passages: list[tuple[str, list[str]]], steps: int = STEPS, seed: int = 5) -> Model:
    """Maximise the likelihood of the languages of ``passages`` (language, words).

    Half of the passages are joined to a stretch of another one, so the model
    sees text that switches language.
    """
    draw = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in passages})
    code = {lang: i for i, lang in enumerate(languages)}
    vocabulary: dict[str, int] = {}
    passages_in, truth = [], []
    for lang, text in passages:
        # A shorter passage is said again until it is long enough.
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in islice(cycle(text), PASSAGE_WORDS)]
        passages_in.append(ids)
        truth.append([code[lang]] * PASSAGE_WORDS)
    words, labels = np.array(passages_in).reshape(-1, PASSAGE_WORDS), np.array(truth).reshape(-1, PASSAGE_WORDS)
    for i in range(0, len(words) - 1, 2):
        cut, other = draw.integers(1, PASSAGE_WORDS), draw.integers(len(words))
        words[i, cut:], labels[i, cut:] = words[other, cut:], labels[other, cut:]

    seen = Counter(f for w in vocabulary for f in set(word_features(w)))
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 1 or f[0] == "="))}
    held = [[features[f] for f in word_features(w) if f in features] for w in vocabulary]
    of_word = np.repeat(np.arange(len(held)), [len(h) for h in held])
    flat = np.array([f for h in held for f in h], np.int64)
    k, n, width = len(languages), len(words), PASSAGE_WORDS
    weights, moves = np.zeros((len(features) + 1, k)), np.eye(k)
    order, wanted = words.T.ravel(), np.eye(k)[labels.T.ravel()]
    counts, starts = np.full(width if n else 0, n), np.arange(width if n else 0) * n
    steps_w, steps_m = np.zeros_like(weights) + 1e-8, np.zeros_like(moves) + 1e-8
    for _ in range(steps if n and k > 1 else 0):
        score = np.stack([np.bincount(of_word, weights[flat, j], len(held)) for j in range(k)], axis=1)
        emit, move = np.exp(_level(score[order])), np.exp(moves)
        marginal, forward, backward = _messages(emit, move, counts, starts)
        off = wanted - marginal
        by_word = np.stack([np.bincount(order, off[:, j], len(held)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[of_word, j], len(weights)) for j in range(k)], axis=1) - 0.1 * weights
        pair = forward[:-n, :, None] * move * (emit * backward)[n:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        slope_m = wanted[:-n].T @ wanted[n:] - pair.sum(axis=0) - 0.1 * moves
        steps_w += slope**2
        steps_m += slope_m**2
        weights += 0.3 * slope / np.sqrt(steps_w)
        moves += 0.3 * slope_m / np.sqrt(steps_m)
    return Model(languages, features, weights.astype(np.float32), np.exp(moves).astype(np.float32))


def _level(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0)


def _letters(word: str) -> list[str]:
    """The parts of ``word`` between fractions, raised digits and the like, which the pattern takes for letters."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


class _Tagger:
    """Scores texts with a model, remembering the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.ones((1024, len(model.languages)), np.float32)

    def ids(self, text: str | None) -> np.ndarray:
        found = _WORD.findall(text.lower()) if text else []
        new = set(found).difference(self.rows)
        if not all(map(str.isalpha, new)):
            found = [part for word in found for part in _letters(word)]
            new = set(found).difference(self.rows)
        new = list(new)
        if new:
            get, none = self.model.features.get, len(self.model.features)
            held = [[get(f, none) for f in word_features(word)] for word in new]
            ends = np.cumsum([0, *map(len, held[:-1])])
            score = np.add.reduceat(self.model.weights[np.fromiter(chain.from_iterable(held), np.int64)], ends)
            at = len(self.rows)
            while at + len(new) > len(self.table):
                self.table = np.concatenate((self.table, np.ones_like(self.table)))
            self.table[at : at + len(new)] = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))
            self.rows.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(self.rows.__getitem__, found), np.int32, len(found))

    def shares(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text the share of every language; zeros without words."""
        lengths = np.array([len(t) for t in texts])
        rank = np.argsort(-lengths, kind="stable")
        out = np.zeros((len(texts), len(self.model.languages)))
        top = int(lengths.max(initial=0))
        if not top:
            return out
        counts = len(texts) - np.searchsorted(np.sort(lengths), np.arange(top), side="right")
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        order = np.empty(int(lengths.sum()), np.int32)
        for place, i in enumerate(rank.tolist()):
            order[starts[: lengths[i]] + place] = texts[i]
        marginal, _, _ = _messages(self.table[order], self.model.transitions, counts, starts)
        total = np.zeros((len(texts), marginal.shape[1]))
        for n, at in zip(counts.tolist(), starts.tolist()):
            total[:n] += marginal[at : at + n]
        out[rank] = total / np.maximum(lengths[rank], 1)[:, None]
        return out


def learn_languages(docs: DataFrame, *, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit a model on passages from a bounded sample of the documents with ``text`` and ``lang``."""
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    share = {r["lang"]: sample_docs / r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not share:
        return Model([], {}, np.zeros((1, 0), np.float32), np.zeros((0, 0), np.float32))
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))
    # Copies of a text are drawn together and count once.
    chosen = known.where(F.shiftrightunsigned("h", 11) / float(1 << 53) < chance).dropDuplicates(["lang", "h"]).withColumn(
        "w", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    places = [F.slice("w", F.pmod(F.xxhash64("h", F.lit(k)), F.greatest(F.size("w") - PASSAGE_WORDS, F.lit(1))).cast("int") + 1,
                      F.lit(PASSAGE_WORDS)) for k in range(PASSAGES)]
    rows = chosen.select("lang", F.explode_outer(F.array(*places)).alias("w")).collect()
    return fit(sorted((r["lang"], r["w"]) for r in rows if r["w"]))


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text in that language, to ``docs``; columns of these names are replaced.

    Only ``text`` is looked at, all of it.  A text that is NULL or has no
    letters gets ``und`` and score 0, as does every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = _Tagger(shared.value)
        for batch in batches:
            done, waiting, size = [np.zeros((0, len(shared.value.languages)))], [], 0
            for text in batch:
                waiting.append(tagger.ids(text) if shared.value.languages else np.empty(0, np.int32))
                size += len(waiting[-1])
                if size > _AT_ONCE or len(tagger.rows) > _REMEMBERED:
                    done.append(tagger.shares(waiting))
                    waiting, size = [], 0
                    if len(tagger.rows) > _REMEMBERED:
                        tagger = _Tagger(shared.value)
            done.append(tagger.shares(waiting))
            shares = np.concatenate(done)
            best = shares.argmax(axis=1) if shares.shape[1] else np.zeros(len(shares), int)
            score = shares.max(axis=1, initial=0.0)
            names = [shared.value.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score)]
            yield pd.DataFrame({"lang_pred": names, "score": np.minimum(score, 1.0)})

    name = free_name(docs, "_tag")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn(name, tag(F.col("text"))).select(*kept, f"{name}.lang_pred", f"{name}.score")


def is_held_out(doc_id: Column, parts: int = 5) -> Column:
    """Every ``parts``-th document by a hash of its id, kept aside to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))
