"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

Two fingerprints within three bits differ by at most one bit in one of their
32-bit halves.  The low 31 bits of a half are covered by the perfect Hamming
code: every value lies within one bit of an anchor (code word).  So a
fingerprint is sent to every anchor within two bits (covering radius plus
threshold), where it meets each partner at that partner's nearest anchor.
There are 2**26 anchors per half, so unrelated fingerprints rarely meet.

Copies share a fingerprint and are collapsed first.  Within an anchor a search
takes one fingerprint, removes everything linked to it from the rest and goes
on from there, so a dense group costs about one comparison per member and
yields a spanning tree, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import component_roots
from ledgerloom.llm.text import free_name, text_key
from ledgerloom.session import durable

SHINGLE_WORDS = 3
MAX_BITS = 3
# Shingles whose bits are unpacked together; bounds the memory that a very long text takes.
_AT_ONCE = 1 << 16
# Anchors with at most this many members are compared all at once, larger ones by a search.
_FEW = 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text.

    Words are set apart by ASCII white space and lower-cased in A-Z.  A bit is
    set when more than half of the shingles' XXH64 values (seed 42) have it.
    Repeated shingles count each time; a text shorter than a shingle is one
    shingle; without words the fingerprint is 0.
    """
    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = min(shingle, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())), np.uint64, len(starts))
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(octets[k : k + _AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
                for k in range(0, len(octets), _AT_ONCE))
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, name: str = "fingerprint", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of ``text`` as a LONG column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col("text")))


def _anchors(half: Column, which: int) -> Column:
    """All code words within two bits of the low 31 bits of ``half``; the nearest comes first."""
    value = half.bitwiseAND(0x7FFFFFFF)
    syndrome = F.lit(0).cast("long")
    for k in range(5):
        positions = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        syndrome = syndrome + F.bit_count(value.bitwiseAND(F.lit(positions))).cast("long") % 2 * (1 << k)
    # Flipping positions i and i ^ syndrome gives a code word; position 0 stands for no flip.
    bit = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.pow(F.lit(2.0), i - 1)).cast("long")
    flipped = F.transform(F.sequence(F.lit(0), F.lit(31)).cast("array<long>"), lambda i: F.when(
        (i < i.bitwiseXOR(syndrome)) | ((syndrome == 0) & (i == 0)),
        value.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(syndrome))) + (which << 31)))
    return F.array_compact(flipped)


def _linked(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges of a spanning forest of the links among distinct fingerprints."""
    left = members
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            step, front = front[:64], front[64:]
            near = np.bitwise_count(step[:, None] ^ left[None, :]) <= max_bits
            found = near.any(axis=0)
            yield step[near[:, found].argmax(axis=0)], left[found]
            front, left = np.concatenate((front, left[found])), left[~found]


def _compare(max_bits: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by anchor; the last anchor of a batch waits for the next one."""
        rest_a, rest_f = np.empty(0, np.int64), np.empty(0, np.uint64)
        for frame in frames:
            anchor = np.concatenate((rest_a, frame["anchor"].to_numpy()))
            prints = np.concatenate((rest_f, frame["print"].to_numpy().view(np.uint64)))
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            rest_a, rest_f = anchor[cut:], prints[cut:]
            yield from _edges(anchor[:cut], prints[:cut], max_bits)
        yield from _edges(rest_a, rest_f, max_bits)

    return compare


def _edges(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    if len(anchor) < 2:
        return
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(np.append(starts, len(anchor)))
    pairs = []
    few = np.repeat(sizes <= _FEW, sizes)
    for gap in range(1, _FEW):
        near = (anchor[gap:] == anchor[:-gap]) & few[gap:] & (np.bitwise_count(prints[gap:] ^ prints[:-gap]) <= max_bits)
        pairs.append((prints[:-gap][near], prints[gap:][near]))
        if gap + 1 >= len(anchor):
            break
    for k in np.flatnonzero(sizes > _FEW):
        pairs.extend(_linked(prints[starts[k] : starts[k] + sizes[k]], max_bits))
    a, b = (np.concatenate([p[i] for p in pairs]).view(np.int64) for i in (0, 1))
    if len(a):
        yield pd.DataFrame({"a": a, "b": b})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct values of ``print`` within ``max_bits`` of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: the anchors cover no more")
    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    near = prints.select("print").distinct().select("print", F.concat(_anchors(low, 0), _anchors(high, 1)).alias("anchors"))
    sent = near.select("print", F.explode_outer("anchors").alias("anchor"))
    dealt = sent.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(_compare(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the group of near duplicates it belongs to.

    Returns ``doc_id``, ``text_key``, ``fingerprint`` (LONG), ``group`` (a
    fingerprint that names the group) and ``component_id`` (the group's
    smallest ``doc_id``; NULL if it has none).  Fingerprints link at
    ``max_bits`` or fewer differing bits, and groups are what links connect.
    Texts that are NULL, empty or blank share fingerprint 0 and link like any
    other; repeated rows are all returned.  Other columns are not read.
    """
    rows = durable(add_fingerprints(docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")), "print", shingle)
                   .drop("text"), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = component_roots(fingerprint_links(prints, max_bits))
    grouped = durable(prints.join(roots, prints["print"] == roots["node"], "left")
                      .select("print", "first", F.coalesce("root", "print").alias("group")), "groups")
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = durable(grouped.join(smallest, "group").select("print", "group", "component_id"), "groups")
    return rows.join(named, "print").select("doc_id", "text_key", F.col("print").alias("fingerprint"), "group", "component_id")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the one with the smallest ``doc_id``."""
    found = near_duplicates(docs, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("m")
    kept = found.groupBy("group").agg(first).select(F.col("m.doc_id").alias("_kept_id"), F.col("m.text_key").alias("_kept_key"))
    key = free_name(docs, "_text_key")
    keyed = docs.withColumn(key, text_key(F.col("text")))
    same = (keyed[key] == kept["_kept_key"]) & keyed["doc_id"].eqNullSafe(kept["_kept_id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).select(*[f"`{c}`" for c in docs.columns])
