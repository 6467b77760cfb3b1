"""The language model on small made-up texts: exact counts, true probabilities and held-out gain."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import jobs, token_model

SCHEMA = "doc_id long, text string, lang string, score string, _row int, n_known int"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n=420):
    """Sentences in which the word before tells the next one, with odd texts between."""
    rng = random.Random(3)
    follow = {"the": ["river", "hill", "Été"], "a": ["stone", "reed"], "river": ["runs", "is"], "hill": ["is", "runs"]}
    texts = []
    for i in range(n):
        words = ["The"]
        while len(words) < 40:
            words.append(rng.choice(follow.get(words[-1].lower(), ["the", "a"])))
        words.insert(rng.randrange(40), f"name{rng.randrange(400)}")
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    odd = [None, "", " \n", "x" * 5000 + " the", "x" * 5000, "the\x0bthe\x0cthe", "a b", texts[0], "The the " * 20_000]
    return texts + odd


def _words(text):
    return _WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + [None]


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 7, 8) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("common", [token_model.COMMON_WORDS, 20])
def test_counts_match_and_the_model_beats_word_frequency(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(token_model, "COMMON_WORDS", common)
    monkeypatch.setattr(token_model, "FREQUENT_WORDS", 15)
    monkeypatch.setattr(token_model, "_TRAINED_AT_ONCE", 128)  # there are few texts to learn from
    texts = _texts()
    _table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.token_scores(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = sorted(got.collect())
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))

    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = Counter(w for t, h in zip(texts, held) if not h for w in _words(t))
    total, distinct = sum(count.values()), len(count)
    for row, text, aside in zip(rows, texts, held):
        words = _words(text)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (aside, len(words), total)
        assert row["n_known"] == sum(count[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words))
        assert row["score"] < 0
    aside = [r for r in rows if r["held_out"] and 30 < r["n_tokens"] < 60]
    assert sum(r["score"] for r in aside) > 0.85 * sum(r["base_score"] for r in aside)
    # The order of words matters to the model alone.
    assert rows[0]["score"] == pytest.approx(rows[len(texts) - 2]["score"])


def test_probabilities_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(token_model, "FREQUENT_WORDS", 6)
    monkeypatch.setattr(token_model, "ENDINGS", 5)
    texts = _texts(60)
    model = token_model.learn_tokens(_table(spark, texts))
    words = [w or "" for w in Counter(w for t in texts for w in _words(t))]
    ending = lambda w: model.vocabulary.rare_unit(w)
    # One unseen word for every ending that the model tells apart, and one for all others.
    unseen = [next(w for w in (f"zz{i}".encode() + e for i in range(99)) if w.decode(errors="ignore") not in words) for e in model.vocabulary.endings if len(e) == 2]
    unseen = [w for w in unseen if ending(w) < len(model.vocabulary.size) - 1] + [b"zz\x01\x01"]
    follow = [(b"the river " + w.encode()) for w in words if len(w) < 100] + [b"the river " + w for w in unseen]
    rows = spark.createDataFrame([(i, f.decode("utf-8")) for i, f in enumerate(follow)], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in token_model.score_texts(rows, model).collect()}
    start = spark.createDataFrame([(0, "the river")], "doc_id long, text string")
    before = token_model.score_texts(start, model).first()["score"]

    # What the end of the text costs after each word is known from the network.
    def last(text):
        line = next(token_model._lines([text], model.vocabulary))
        return token_model.log_chances(model.network, line.units, line.at)[-1] / math.log(10)

    end_alone = last(b"the river")
    chance = [10 ** (scored[i]["score"] - last(f) - (before - end_alone)) for i, f in enumerate(follow) if f != b"the river "]
    long_words = [w for w in words if len(w) >= 100]
    for w in long_words:
        text = b"the river " + w.encode()
        row = token_model.score_texts(spark.createDataFrame([(0, text.decode())], "doc_id long, text string"), model).first()
        chance.append(10 ** (row["score"] - last(text) - (before - end_alone)))
    # Endings of one byte or cut letters have an unseen word as well, which no text here can show.
    missing = sum(
        10 ** 0 * np.exp(_unit_chance(model, unit)) * model.vocabulary.unseen[unit] / (model.vocabulary.size[unit] + model.vocabulary.unseen[unit])
        for unit in range(token_model.FREQUENT_WORDS + 1, len(model.vocabulary.size)) if unit not in {ending(w) for w in unseen})
    assert sum(chance) + 10**end_alone + missing == pytest.approx(1, abs=1e-4)


def _unit_chance(model, unit):
    """Log probability of ``unit`` after the words "the river"."""
    line = next(token_model._lines([b"the river"], model.vocabulary))
    line.units[line.at[-1]] = unit
    return token_model.log_chances(model.network, line.units, line.at)[-1]


def test_learning_follows_the_slope():
    """One small step raises the probability of what was seen."""
    size = np.array([0, 50.0, 30, 20, 10])
    network = token_model._first_network(size)
    line = np.array([0, 0, 0, 1, 2, 3, 1, 2, 3, 4], np.int32)
    at = np.arange(3, 10)
    trainer = token_model._Trainer(network, size)
    for _ in range(200):
        trainer.learn(line, at)
    assert token_model.log_chances(trainer.network, line, at).sum() > token_model.log_chances(network, line, at).sum() + 1


def test_extreme_scores_still_add_up():
    network = token_model._first_network(np.ones(5))
    network.bias[:] = [500, 499, 0, -500]
    line = np.array([0, 0, 0, 1, 2], np.int32)
    odds = math.log(1 + math.exp(-1))
    np.testing.assert_allclose(token_model.log_chances(network, line, np.array([3, 4])), [-odds, -1 - odds], atol=1e-4)


def test_empty_tables(spark, tmp_path):
    _table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.token_scores(spark, str(tmp_path)).collect() == []
    model = token_model.learn_tokens(_table(spark, []))
    row = token_model.score_texts(_table(spark, ["a b"]), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0) and row["score"] <= 0
