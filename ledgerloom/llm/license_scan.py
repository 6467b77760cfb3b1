"""Find licence texts in documents through their rarest words.

Every licence template is a short word sequence, of which the words that are
rarest over the whole corpus are indexed with their positions.  Where a document
holds enough of them, each of their places, less the word's position in the
template, is a place where that template may start.  A template counts if enough
rare words agree on one place and its mandatory key phrase stands in the document
too; a key phrase alone says nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import text_key, words
from ledgerloom.session import durable

# Short phrases that name a licence, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or telling sentences of common licences, lower-case, and the key phrase that each must come with.
TEMPLATES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", "permission is hereby granted"),
    "apache": ("you may not use this file except in compliance with the license you may obtain a copy of the license at",
               "in compliance with the license"),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "free software foundation"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "redistribution and use in source"),
    "mpl": ("this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "with or without fee is hereby granted"),
    "cc": ("this work is licensed under a creative commons attribution license", "creative commons attribution"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
}
# So many of each template's rarest words are looked up.
RARE_WORDS = 6
# Share of those words that must agree on one place.
MIN_AGREEMENT = 0.5
_PLACES = "array<struct<start:int,label:string>>"
_WORDS = "array<struct<label:string,word:string,positions:array<int>>>"


def _phrase_starts(phrase: str) -> Column:
    """Positions in ``w`` where the words of ``phrase`` stand one after the other."""
    parts = phrase.split()
    last = F.array_compact(F.transform("w", lambda x, i: F.when(x == parts[-1], i)))
    matches = lambda i: _all([F.get("w", i - back) == part for back, part in enumerate(reversed(parts))])
    return F.transform(F.filter(last, lambda i: (i >= len(parts) - 1) & matches(i)), lambda i: i - (len(parts) - 1))


def _none(kind: str) -> Column:
    return F.array().cast(kind)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def _holds(phrase: str) -> Column:
    """All words of ``phrase`` occur somewhere; cheap, and spares most documents the search for it."""
    return _all([F.array_contains("known", w) for w in phrase.split()])


def _places(phrase: str, label: str) -> Column:
    found = F.transform(_phrase_starts(phrase), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
    return F.when(_holds(phrase), found).otherwise(_none(_PLACES))


def _rare_places(label: str, rare: list[str]) -> Column:
    """For each rare word of a template, its positions in ``w``."""
    own = F.array_intersect("known", F.lit(rare))
    return F.transform(own, lambda k: F.struct(
        F.lit(label).alias("label"), k.alias("word"),
        F.array_compact(F.transform("w", lambda x, i: F.when(x == k, i))).alias("positions")))


def scan_licenses(docs: DataFrame, *, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document with the licences its text names or quotes.

    Returns ``doc_id``, ``n_words``, ``places`` (start and label of every
    naming phrase, words counted from 0), ``named`` (their labels),
    ``quoted`` (labels of templates found through rare words) and ``score``
    (1 where a phrase names a licence, else the best agreement of a template's
    rare words, 0 without any).  A NULL or empty text has no words and no
    licence; repeated rows each get a row.  Other columns are not read.
    """
    vocabulary = sorted({w for text, _ in templates.values() for w in text.split()} | {w for p in phrases for w in p.split()})
    read = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    known = read.withColumn("known", F.array_intersect("w", F.lit(vocabulary)))
    places = F.concat(_none(_PLACES), *[_places(phrase, label) for phrase, label in phrases.items()])
    # One row per licence word: how many documents hold it. A word that none holds is the rarest.
    spread = {r["word"]: r["n"] for r in known.select(F.explode("known").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rare = {label: sorted(set(text.split()), key=lambda word: (spread.get(word, 0), word))[:RARE_WORDS] for label, (text, _) in templates.items()}
    enough = lambda label: F.size(F.array_intersect("known", F.lit(rare[label]))) >= MIN_AGREEMENT * len(rare[label])
    quotes = F.concat(_none(_WORDS), *[
        F.when(enough(label) & _holds(key) & (F.size(_phrase_starts(key)) > 0), _rare_places(label, rare[label])).otherwise(_none(_WORDS))
        for label, (_, key) in templates.items()])
    seen = durable(known.select("doc_id", "text_key", F.size("w").cast("long").alias("n_words"), places.alias("places"), quotes.alias("quotes")),
                   "licence-words")

    postings = [(label, word, at, len(rare[label])) for label, (text, _) in templates.items()
                for at, word in enumerate(text.split()) if word in rare[label]]
    index = F.broadcast(docs.sparkSession.createDataFrame(postings, "label string, word string, at int, of int"))
    row = ["doc_id", "text_key", "label"]
    held = seen.where("size(quotes) > 0").select("doc_id", "text_key", F.explode("quotes").alias("q")).select(
        "doc_id", "text_key", "q.*").distinct()
    votes = held.join(index, ["label", "word"]).select(*row, "of", "word", F.explode("positions").alias("position"), "at")
    agreed = votes.groupBy(*row, (F.col("position") - F.col("at")).alias("start")).agg(
        (F.count_distinct("word") / F.first("of")).alias("share")).where(F.col("share") >= MIN_AGREEMENT)
    quoted = agreed.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    joined = seen.join(quoted, (seen["text_key"] == quoted["_key"]) & seen["doc_id"].eqNullSafe(quoted["_id"]), "left")
    return joined.select(
        "doc_id", "n_words", "places",
        F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))).alias("named"),
        F.array_sort(F.coalesce("quoted", F.array().cast("array<string>"))).alias("quoted"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
