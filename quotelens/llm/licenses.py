"""License detection with a positional index of rare license words.

The index holds short fixed passages of common licenses. For each passage it keeps the
words that are rarest over the whole corpus (highest inverse document frequency) with
their positions in the passage. A document is looked up by these words alone: each hit says where
the passage would have to start, the hits that agree on a start are intersected, and
the passage counts as found where its mandatory key phrase stands word for word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.once import once
from quotelens.llm.tables import text_or_empty


class Passage(NamedTuple):
    """A run of license words. ``key`` (start, end) must stand word for word; ``share`` of all words must agree."""

    label: str
    words: str
    key: tuple[int, int] | None = None
    share: float = 1.0


#: The plain mentions that are always reported, wherever their words stand consecutively.
MENTIONS = (
    Passage("gpl", "gnu general public license"),
    Passage("apache", "apache license"),
    Passage("cc-by", "cc by"),
    Passage("mit", "mit license"),
)

#: Opening or granting sentences of license texts and further mentions.
LICENSE_TEXTS = (
    Passage("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", (0, 7), 0.8),
    Passage("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", (6, 12), 0.8),
    Passage("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", (13, 17), 0.8),
    Passage("lgpl", "gnu lesser general public license"),
    Passage("agpl", "gnu affero general public license"),
    Passage("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", (0, 8), 0.8),
    Passage("bsd", "bsd license"),
    Passage("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", (0, 4), 0.8),
    Passage("mpl", "mozilla public license"),
    Passage("epl", "eclipse public license"),
    Passage("unlicense", "this is free and unencumbered software released into the public domain", (2, 6), 0.8),
    Passage("cc-by-nc", "cc by nc"),
    Passage("cc-by-sa", "cc by sa"),
    Passage("cc-by-nd", "cc by nd"),
    Passage("cc0", "cc0 1 0 universal"),
    Passage("cc-by", "creative commons attribution"),
)

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z folded."""
    # lower() would also turn the Kelvin sign and dotted capital I into ASCII letters.
    special = text.rlike("[İK]")
    folded = F.when(special, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))
    return F.filter(F.split(folded, _NOT_WORD), lambda w: w != "")


def word_frequencies(words: DataFrame, passages: tuple[Passage, ...]) -> dict[str, int]:
    """Number of documents holding each license word; as many entries as the passages have words at most."""
    vocabulary = sorted({w for p in passages for w in p.words.split()})
    held = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def find_licenses(docs: DataFrame, text_col: str = "text", mentions: tuple[Passage, ...] = MENTIONS,
                  license_texts: tuple[Passage, ...] = LICENSE_TEXTS) -> DataFrame:
    """All columns of ``docs`` with the licenses that each document names or quotes.

    Adds n_words, places (array of (start word, words, label, base, score) of every passage found; ``base`` marks the plain
    mentions), and replaces input columns of these names. Null and empty texts have no words and no places. Overlapping places
    are all reported. score is the share of the passage's words that stand in place.
    """
    passages = mentions + license_texts
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "places")]
    frequencies = word_frequencies(docs.select(words_of(text_or_empty(text_col)).alias("words")), passages)

    # Posting lists: rare word -> (passage, position in it).
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, passage in enumerate(passages):
        words = passage.words.split()
        # With d words allowed to differ, one of any d + 1 words is in place. Words that no document holds can't be.
        differing = max(d for d in range(len(words)) if (len(words) - d) / len(words) >= passage.share)
        rarest = sorted(range(len(words)), key=lambda i, w=words: (w[i] not in frequencies, frequencies.get(w[i], 0), i))[:differing + 1]
        for position in rarest:
            postings.setdefault(words[position], []).append((number, position))
    rare = sorted(postings)

    rows = docs.select(*own, once(F.struct(words_of(text_or_empty(text_col)).alias("words"))).alias("_t"))
    words = F.col("_t.words")
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    rows = rows.select("*", once(hits).alias("_hits"))

    # A start is kept as start * passages + passage, so that agreeing hits fall together.
    def lookup(i: Column) -> Column:
        word = F.get(words, i)
        offsets = F.lit(None).cast("array<bigint>")
        for w in rare:
            offsets = F.when(word == w, F.array(*[F.lit(n - p * len(passages)).cast("bigint") for n, p in postings[w]])).otherwise(offsets)
        return F.transform(offsets, lambda o: o + i * len(passages))

    aligned = F.array_distinct(F.flatten(F.transform("_hits", lookup)))
    rows = rows.select("*", once(F.filter(aligned, lambda s: s >= 0)).alias("_starts"))

    def verified(s: Column) -> Column:
        start, number = F.floor(s / len(passages)).cast("int"), F.pmod(s, F.lit(len(passages)))
        place = F.lit(None).cast("struct<start:int,words:int,label:string,base:boolean,score:double>")
        for n, passage in enumerate(passages):
            expected = passage.words.split()
            a, b = passage.key or (0, len(expected))
            key = F.slice(words, start + 1 + a, b - a) == F.array(*map(F.lit, expected[a:b]))
            if passage.share == 1:
                score, agree = F.lit(1.0), key
            else:
                in_place = F.size(F.filter(F.zip_with(F.slice(words, start + 1, len(expected)), F.array(*map(F.lit, expected)), lambda x, y: x == y), lambda x: x))
                score = in_place / len(expected)
                agree = key & (score >= passage.share)
            place = F.when(number == n, F.when(agree, F.struct(
                start.alias("start"), F.lit(len(expected)).alias("words"), F.lit(passage.label).alias("label"),
                F.lit(n < len(mentions)).alias("base"), score.cast("double").alias("score")))).otherwise(place)
        return place

    places = F.filter(F.transform("_starts", verified), lambda p: p.isNotNull())
    return rows.select(*own, F.size(words).cast("long").alias("n_words"), once(F.array_sort(places)).alias("places"))
