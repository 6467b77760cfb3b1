"""Score texts with a log-bilinear language model learned from the corpus.

The model guesses each word from the words before it: their vectors, weighted
by position, add up to a vector that is compared with that of every candidate.
Frequent words have a vector each.  All other words share one with those of the
same ending, which tells their language and form; within an ending a word is as
likely as it is frequent, and one part is left for words not seen in training.
Candidates are few, so the scores of all of them are added up and what the
model returns are true probabilities.

Every training text is learned from, by noise-contrastive estimation: each task
trains a copy of the network on its share of the texts, and the copies are
averaged.  Counts of the most frequent words are broadcast; rarer words look
theirs up in a join.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import free_name
from ledgerloom.session import durable

FREQUENT_WORDS = 191  # with a vector of their own, the end of a text included
ENDINGS = 64
CONTEXT_WORDS = 3
DIMENSIONS = 16
NOISE_WORDS = 64
# Texts are dealt to so many rounds of training; copies of the network are averaged after each.
ROUNDS = 2
# At most so many of the most frequent words are sent to every task with their counts.
COMMON_WORDS = 200_000
# Longer words are known by a digest, so that no table of words holds long texts.
LONGEST_WORD = 64
END = b""
_TRAINED_AT_ONCE = 2048
_STEP = 0.3
_SCORED_AT_ONCE = 512
_WORDS_AT_ONCE = 1 << 17


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    words = text.lower().split() if text else []
    words.append(END)
    if len(max(words, key=len)) > LONGEST_WORD:
        words = [w if len(w) <= LONGEST_WORD else b" " + hashlib.blake2b(w, digest_size=16).digest() + w[-2:] for w in words]
    return words


class Network(NamedTuple):
    """Weights, one column per unit: a frequent word or an ending. Unit 0 stands for what precedes a text."""

    before: np.ndarray
    position: np.ndarray
    guess: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])

    def filled(self, flat: np.ndarray) -> Network:
        parts = np.split(flat.astype(np.float32), np.cumsum([part.size for part in self])[:-1])
        return Network(*[new.reshape(old.shape) for new, old in zip(parts, self)])


class Vocabulary(NamedTuple):
    """What the training texts hold, in numbers that do not grow with them beyond fixed limits."""

    n_tokens: int
    n_words: int
    rank: dict[bytes, int]  # of the common words, those with their own unit first
    count: np.ndarray  # by rank
    unit: np.ndarray  # by rank
    endings: dict[bytes, int]
    size: np.ndarray  # tokens in training by unit
    unseen: np.ndarray  # what an unseen word of the unit counts

    def rare_unit(self, word: bytes) -> int:
        return self.endings.get(word[-2:], len(self.size) - 1)


class TokenModel(NamedTuple):
    vocabulary: Vocabulary
    network: Network
    counts: DataFrame  # word and n of every word


def count_words(docs: DataFrame, column: str = "text") -> DataFrame:
    """``word`` and ``n`` for every word of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    whole = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"), F.sum(F.when(F.col("word") == END, F.col("n"))).alias("ends")).first()
    # The lowest level of frequency above which there are few enough words; sorting all words would send many more to the driver.
    level, room, lowest = F.floor(F.log2("n") * 16), COMMON_WORDS, math.inf
    for at, n in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = at
    chosen = counts.where((level >= lowest) & (F.col("word") != END)).collect()
    common = [(END, whole["ends"] or 0)] + sorted([(bytes(r["word"]), r["n"]) for r in chosen], key=lambda held: (-held[1], held[0]))
    # Two bytes have at most 65,793 values.
    by_ending = counts.groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"))
    left = {bytes(r["ending"]): [r["n"], r["once"]] for r in by_ending.collect()}
    own = common[:FREQUENT_WORDS]
    for word, n in own:
        if n:
            left[word[-2:]][0] -= n
            left[word[-2:]][1] -= n == 1
    ranked = sorted(left, key=lambda ending: (-left[ending][0], ending))[: ENDINGS - 1]
    endings = {ending: 1 + FREQUENT_WORDS + i for i, ending in enumerate(ranked)}
    size, once = np.zeros(1 + FREQUENT_WORDS + ENDINGS), np.zeros(1 + FREQUENT_WORDS + ENDINGS)
    size[1 : 1 + len(own)] = [n for _, n in own]
    for ending, (n, seldom) in left.items():
        unit = endings.get(ending, len(size) - 1)
        size[unit] += n
        once[unit] += seldom
    units = [i + 1 if i < FREQUENT_WORDS else endings.get(word[-2:], len(size) - 1) for i, (word, _) in enumerate(common)]
    # As many tokens are expected to be new as there were words seen only once.
    return Vocabulary(whole["tokens"] or 0, whole["words"], {word: i for i, (word, _) in enumerate(common)}, np.array([n for _, n in common], np.float64),
                      np.array(units, np.int32), endings, size, np.maximum(once, 1.0))


def _first_network(size: np.ndarray) -> Network:
    """A network that knows how frequent each unit is and nothing else."""
    draw = np.random.default_rng(0)
    before = draw.standard_normal((DIMENSIONS, len(size))) * 0.3
    position = np.full((CONTEXT_WORDS, DIMENSIONS), CONTEXT_WORDS**-0.5)
    chance = (size[1:] + 1) / (size[1:] + 1).sum()
    return Network(*[part.astype(np.float32) for part in (before, position, np.zeros((DIMENSIONS, len(size) - 1)), np.log(chance))])


class _Line(NamedTuple):
    """Texts one after another as units, with room for the context before each."""

    units: np.ndarray
    at: np.ndarray  # places of tokens
    rank: np.ndarray  # per token, -1 if it is not common
    rare: list[bytes]
    lengths: list[int]


def _lines(texts: list[bytes | None], vocabulary: Vocabulary) -> Iterator[_Line]:
    """``texts`` in lines of about ``_WORDS_AT_ONCE`` words."""
    waiting, size = [], 0
    for i, text in enumerate(texts):
        waiting.append(tokens(text))
        size += len(waiting[-1])
        if size < _WORDS_AT_ONCE and i < len(texts) - 1:
            continue
        lengths = [len(words) for words in waiting]
        words = [word for held in waiting for word in held]
        get = vocabulary.rank.get
        rank = np.array([get(word, -1) for word in words], np.int32)
        unit = vocabulary.unit[rank]
        seldom = np.flatnonzero(rank < 0)
        rare = [words[j] for j in seldom]
        unit[seldom] = [vocabulary.rare_unit(word) for word in rare]
        at = np.arange(size) + np.repeat(np.arange(1, len(lengths) + 1) * CONTEXT_WORDS, lengths)
        units = np.zeros(at[-1] + 1, np.int32)
        units[at] = unit
        yield _Line(units, at, rank, rare, lengths)
        waiting, size = [], 0


def _context(network: Network, line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The guessed vector for each place, one per column."""
    weighted = network.position[:, None] * network.before.T
    return sum(table[line[at - k - 1]] for k, table in enumerate(weighted)).T


class _Trainer:
    """Learns to tell words of the texts from noise drawn by frequency."""

    def __init__(self, network: Network, size: np.ndarray):
        self.network = Network(*[part.copy() for part in network])
        self.seen = [np.full(part.shape, 1e-2) for part in network]
        self.chance = (size[1:] + 1) / (size[1:] + 1).sum()
        self.draw = np.random.default_rng(1)

    def learn(self, line: np.ndarray, at: np.ndarray) -> None:
        before, position, guess, bias = self.network
        units, target = len(bias), line[at] - 1
        noise = self.draw.choice(units, NOISE_WORDS, p=self.chance)
        # Log odds that noise would have produced the word, which the score must beat.
        by_noise = (bias - np.log(self.chance * NOISE_WORDS)).astype(np.float32)
        context = _context(self.network, line, at)
        aim = np.take(guess, target, axis=1)
        miss = -1 / (1 + np.exp((context * aim).sum(axis=0) + by_noise[target]))
        taken = (-guess[:, noise]).T @ context
        taken -= by_noise[noise][:, None]
        np.reciprocal(np.add(np.exp(taken, out=taken), 1, out=taken), out=taken)
        back = aim * miss + guess[:, noise] @ taken
        add_up = lambda index, rows, n: np.array([np.bincount(index, row, n) for row in rows])
        to_guess = add_up(target, context * miss, units) + add_up(noise, (taken @ context.T).T, units)
        to_bias = np.bincount(target, miss, units) + np.bincount(noise, taken.sum(axis=1), units)
        reached = [add_up(line[at - k - 1], back, units + 1) for k in range(CONTEXT_WORDS)]
        to_before = sum(part * weight[:, None] for part, weight in zip(reached, position))
        to_position = np.array([(part * before).sum(axis=1) for part in reached])
        for part, seen, slope in zip(self.network, self.seen, (to_before, to_position, to_guess, to_bias)):
            slope /= len(at)
            seen += slope**2
            part -= _STEP * slope / np.sqrt(seen)


def _train(docs: DataFrame, column: str, vocabulary: Vocabulary) -> Network:
    network = _first_network(vocabulary.size)
    context = docs.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    for turn in range(ROUNDS):
        start = context.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, learned = _Trainer(start.value, known.value.size), 0
            for batch in batches:
                for line in _lines(batch.column(0).cast(pa.binary()).to_pylist(), known.value):
                    places = trainer.draw.permutation(line.at)
                    for part in np.array_split(places, -(-len(places) // _TRAINED_AT_ONCE)):
                        trainer.learn(line.units, part)
                    learned += len(places)
            weights = np.append(trainer.network.flat().astype(np.float64), 1.0) * learned
            if learned:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights)], ["at", "weight"])

        dealt = docs.where(F.pmod(F.xxhash64(column), F.lit(ROUNDS)) == turn).select(column)
        summed = dealt.mapInArrow(train, "at long, weight double").groupBy("at").agg(F.sum("weight").alias("weight")).orderBy("at").collect()
        if summed:
            weights = np.array([r["weight"] for r in summed])
            network = network.filled(weights[:-1] / weights[-1])
    return network


def learn_tokens(docs: DataFrame, column: str = "text") -> TokenModel:
    """Learn a model from all texts of ``docs``; repeated texts count each, NULL is an empty text."""
    counts = durable(count_words(docs, column), "word-counts")
    vocabulary = _vocabulary(counts)
    return TokenModel(vocabulary, _train(docs, column, vocabulary), counts)


def log_chances(network: Network, line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural log of the probability of the unit at each place, given the places before it."""
    out = np.empty(len(at))
    table = np.vstack((network.guess, network.bias)).T.copy()
    context = np.ones((len(table[0]), _SCORED_AT_ONCE), np.float32)
    scores = np.empty((len(table), _SCORED_AT_ONCE), np.float32)
    for i in range(0, len(at), _SCORED_AT_ONCE):
        part = at[i : i + _SCORED_AT_ONCE]
        if len(part) < _SCORED_AT_ONCE:
            context, scores = context[:, : len(part)].copy(), scores[:, : len(part)].copy()
        context[:-1] = _context(network, line, part)
        np.matmul(table, context, out=scores)
        own = scores[line[part] - 1, np.arange(len(part))]
        with np.errstate(over="ignore", divide="ignore"):
            total = np.log(np.exp(scores, out=scores).sum(axis=0))
        if not np.isfinite(total).all():  # beyond what exp can hold, which takes a slower sum
            total = np.logaddexp.reduce(table @ context, axis=0)
        out[i : i + len(part)] = own - total
    return out


def score_texts(docs: DataFrame, model: TokenModel, column: str = "text") -> DataFrame:
    """The columns of ``docs`` but its texts, with log10 probabilities of every whole text.

    Adds ``n_tokens`` (words and the end of the text), ``n_known`` (those seen
    in training), ``base_score`` (by word frequency alone, one added to each
    count) and ``score`` (by the model); columns of these names are replaced.
    NULL is scored as an empty text, and repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))
    kind = "struct<tokens: long, known: long, base: double, score: double, rare: array<struct<word: binary, unseen: double>>>"

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        vocabulary, network = shared.value
        log_count = np.log10(vocabulary.count + 1)
        log_size = np.log10(vocabulary.size + vocabulary.unseen)
        # Inside its unit: a frequent word is certain, others are as likely as they are frequent.
        alone = np.arange(len(vocabulary.count)) < FREQUENT_WORDS
        inside = np.where(alone, 0.0, np.log10(np.maximum(vocabulary.count, 1)) - log_size[vocabulary.unit])
        parts = []
        for line in _lines(texts.cast(pa.binary()).to_pylist(), vocabulary):
            is_rare, unit = line.rank < 0, line.units[line.at]
            score = log_chances(network, line.units, line.at) / np.log(10)
            score += np.where(is_rare, -log_size[unit], inside[line.rank])
            first = np.append(0, np.cumsum(line.lengths)[:-1])
            known = ~is_rare & (vocabulary.count[line.rank] > 0)
            rare = pa.StructArray.from_arrays([pa.array(line.rare, pa.binary()), pa.array(vocabulary.unseen[unit[is_rare]])], ["word", "unseen"])
            ends = np.append(0, np.cumsum(np.add.reduceat(is_rare.astype(np.int32), first))).astype(np.int32)
            columns = [pa.array(line.lengths, pa.int64()), pa.array(np.add.reduceat(known.astype(np.int64), first)),
                       pa.array(np.add.reduceat(np.where(is_rare, 0.0, log_count[line.rank]), first)), pa.array(np.add.reduceat(score, first)),
                       pa.ListArray.from_arrays(ends, rare)]
            parts.append(pa.StructArray.from_arrays(columns, ["tokens", "known", "base", "score", "rare"]))
        return pa.concat_arrays(parts)

    row, found = free_name(docs, "_row"), free_name(docs, "_found")
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in (column.lower(), *added)]
    measured = durable(docs.withColumn(found, measure(F.col(column))).select(
        *[f"`{c}`" for c in kept], found, F.monotonically_increasing_id().alias(row)), "token-scores")

    rare = measured.select(F.col(row).alias("_of"), F.inline(f"{found}.rare")).join(model.counts, "word", "left")
    sums = rare.groupBy("_of").agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("_base"),
                                   F.sum(F.log10(F.coalesce("n", "unseen"))).alias("_score"))
    joined = measured.join(sums, measured[row] == sums["_of"], "left")
    plus = lambda name, extra: F.col(f"{found}.{name}") + F.coalesce(sums[extra], F.lit(0))
    size = float(np.log10(model.vocabulary.n_tokens + model.vocabulary.n_words + 1))
    return joined.select(
        *[measured[f"`{c}`"] for c in kept], F.col(f"{found}.tokens").alias("n_tokens"), plus("known", "_known").alias("n_known"),
        (plus("base", "_base") - F.col(f"{found}.tokens") * size).alias("base_score"), plus("score", "_score").alias("score"))
