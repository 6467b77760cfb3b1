"""The source audit against plain counting on small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import jobs, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, value string"
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _direct(rows, min_docs):
    """Expected rows, counted document by document."""
    docs, total, group = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source, found = lang or "", source or "", _terms(text)
        docs[lang].update(set(found))
        total[lang].update(found)
        group[lang, source].update(found)
    out = []
    for lang, source in group:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        own, usual = share(group[lang, source]), share(total[lang])
        pairs = []
        for other_lang, item in group:
            if other_lang == lang and item != source:
                there = share(group[lang, item])
                pairs.append((sum(abs(own[t] - there[t]) for t in kept), item))
        marks = [(own[t] - usual[t], t) for t in kept if group[lang, source][t] and own[t] > usual[t]]
        for part, found, most in (("pair", pairs, None), ("term", marks, 50)):
            ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def _rows(n=260):
    rng = random.Random(4)
    pool = ["the", "The", "river", "riverbank", "riverbankside", "riverbanksides", "straße", "ÉTÉ", "été", "日本語の文章", "a", "x1y", "it's"]
    pool += ["".join(rng.choice("abc") for _ in range(rng.randint(1, 20))) for _ in range(80)]
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "é", None])
        words = rng.choices(pool[: 30 + 20 * len(source or "")], k=rng.randint(0, 60))
        rows.append((rng.choice([" ", "\n", "-"]).join(words) if i % 17 else None, lang, source))
    rows += [("wörter" * 9000, "en", "s1")] * 3 + [("42 !", "xx", "lonely"), (None, "xx", "other")]
    return rows + rows[:9]


def test_audit_matches_counting(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(source_audit, "_CELLS", 40)
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, "t", 1, "v") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    for min_docs in (3, 30):
        got = source_audit.compare_sources(docs, min_docs=min_docs)
        want = _direct(rows, min_docs)
        assert {r[2] for r in want} == {"pair", "term"}
        assert sorted(tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()) == want


def test_registered_job_and_empty_table(spark, tmp_path):
    for name, rows in (("some", _rows(400)), ("none", [])):
        folder = tmp_path / name
        spark.createDataFrame([(i, *r, "t", 1, "v") for i, r in enumerate(rows)], SCHEMA).write.parquet(str(folder / "documents.parquet"))
        got = jobs.source_divergence(spark, str(folder))
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == _direct(rows, 30)


@pytest.mark.parametrize("seed", range(5))
def test_pointers_are_sorted_by_their_words(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 7, 8, 9, 16, 17, 40]))).encode() for _ in range(300)]
    ends = np.cumsum([len(w) for w in words])
    order, run = source_audit.sort_pointers(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert order.tolist() == sorted(range(300), key=lambda i: (words[i], i))
    assert run[-1] == len(set(words))
