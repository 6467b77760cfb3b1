"""Jobs over whole tables against direct versions in Python: exact columns, digests and positions.

The rows are made up. They hold NULLs, repeated rows, very long texts and columns
named like those that the jobs add or use on the way.
"""

import hashlib
import random
import re

import pytest
import xxhash

from ledgerloom.llm import jobs

DOCS = "doc_id long, text string, source string, lang string, _text_key int, w string, items string, size string, known string"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _prose(rng, n):
    return " ".join(rng.choice(["river", "Sand", "hill,", "été", "reed", "moon7", "tide", "storm"]) + rng.choice("abcdefgh") for _ in range(n))


def _write(spark, folder, texts, **tables):
    rows = [(i, t, f"s{i % 3}", "en", 0, "a", "b", "c", "d") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(folder / "documents.parquet"))
    for name, (schema, found) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_contamination(spark, tmp_path):
    rng = random.Random(1)
    items = [(i, _prose(rng, rng.choice([3, 12, 13, 14, 40]))) for i in range(12)] + [(12, None), (13, "?"), (3, "again " * 13)]
    texts = [_prose(rng, 60) for _ in range(20)] + [None, "", "!!"]
    for i, (_, item) in enumerate(items[:12]):
        words = item.split()
        texts.append(f"{_prose(rng, 5 + 40 * (i % 3))} {' '.join(words[i % 3:]).upper()} {_prose(rng, 9)}")
    texts += [texts[-1], "x " * 60_000 + items[4][1]]
    folder = _write(spark, tmp_path, texts, benchmark=("item_id int, text string, items string", [(*i, "x") for i in items]))

    want = []
    for doc_id, text in enumerate(texts):
        words = _WORD.findall(_lower(text))
        hit, found = set(), set()
        windows = {}
        for item_id, item in items:
            own = _WORD.findall(_lower(item))
            size = min(len(own), 13)
            for k in range(len(own) - size + 1 if own else 0):
                windows.setdefault(tuple(own[k : k + size]), set()).add(str(item_id))
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                ids = windows.get(tuple(words[k : k + size]))
                if ids:
                    hit.update(range(k, k + size))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    got = jobs.benchmark_contamination(spark, folder)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, got.collect())) == want and any(w[-1] for w in want)


def test_fingerprints_and_groups(spark, tmp_path):
    rng = random.Random(2)
    base = _prose(rng, 150)
    texts = [None, " ", "A b", "a B", base, base, *[f"{base} {_prose(rng, k)}" for k in range(1, 12)], *[_prose(rng, 50) for _ in range(15)], "long " * 50_000]
    prints = []
    for text in texts:
        words = _SPACED.findall(_lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 3) for own in prints]
    got = jobs.duplicate_documents(spark, _write(spark, tmp_path, texts))
    assert got.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


def test_licence_places(spark, tmp_path):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    texts = ["MIT License! the mit-license", "GNU General Public License or Apache License", None, "", "license mit", "mit " * 40_000 + "license", "MIT Licenseé"]
    want = []
    for doc_id, text in enumerate(texts):
        words = _WORD.findall(_lower(text))
        places = [(i, label) for i in range(len(words)) for name, label in names.items() if tuple(words[i : i + len(name)]) == name]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    got = jobs.document_licenses(spark, _write(spark, tmp_path, texts))
    assert got.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = sorted(map(tuple, got.collect()))
    assert [r[:6] for r in rows] == want
    assert all(set(r[5].split(",")) <= set(r[6].split(",")) and 0 <= r[7] <= 1 for r in rows)


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.duplicate_documents, jobs.document_licenses, jobs.source_mix])
def test_empty_tables(spark, tmp_path, job):
    assert job(spark, _write(spark, tmp_path, [], benchmark=("item_id int, text string", []))).count() == 0


def test_mix_counts_words_and_repeats(spark, tmp_path):
    rng = random.Random(3)
    texts = [_prose(rng, rng.randint(0, 40)) for _ in range(300)] + [None, "word " * 400]
    got = jobs.source_mix(spark, _write(spark, tmp_path, texts)).collect()
    size = [len(_SPACED.findall(t or "")) for t in texts]
    total = {f"s{k}": sum(size[k::3]) for k in range(3)}
    assert [(r["size"], r["source_size"]) for r in sorted(got)] == [(s, total[f"s{i % 3}"]) for i, s in enumerate(size)]
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    # Weights 5, 2 and 1 of all words, none above three times its source.
    target = {f"s{k}": sum(size) * weight / 8 for k, weight in enumerate((5, 2, 1))}
    assert all(abs(r["target"] - target[r["source"]]) < 1 for r in got)
    for source, wanted in target.items():
        assert abs(sum(r["taken"] for r in got if r["source"] == source) - wanted) <= 400
