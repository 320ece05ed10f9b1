"""License scans: named license phrases, and notices found by an exact set-similarity join.

A text is read in overlapping blocks of words, across line ends, since notices are mostly wrapped.
Blocks fit the notices: for one of up to n words (n a power of two) they have 2 n words and start every n
words, so it stands whole in one of them.  A block matches a notice when it holds at least
`containment` of the notice's distinct words.  Words are ordered by how many documents hold
them, rarest first.  A matching block must hold one of the rarest words of the notice (its
prefix), must be long enough, and must leave enough words behind the first shared one; only
blocks that pass these three filters are compared in full.  All of it runs as Spark columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_PHRASE = rf"(?i)(?<!{_LETTER})(mit|apache|general{_SPACE}public){_SPACE}license(?!{_LETTER})"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Customary short notices of common licenses, as lower-case words, with the label of each.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0 universal public domain dedication"),
]


def _words(text: Column) -> Column:
    return F.split(F.translate(text, _UPPER, _LOWER), _SPACE)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """The given words, those in the fewest documents first, ties by name."""
    held = docs.select(F.explode(F.array_intersect(_strings(words), F.split(F.lower("text"), _SPACE))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _block_size(words: int) -> int:
    return 1 << (max(words, 8) - 1).bit_length()


def _blocks(words: Column, size: int) -> Column:
    """Blocks of 2 * size words, one every `size` words, as (size, first, block)."""
    last = F.greatest(F.lit(0), F.ceil((F.size(words) - 2 * size) / size).cast("int")) * size
    return F.transform(F.sequence(F.lit(0), last, F.lit(size)), lambda at: F.struct(
        F.lit(size).alias("size"), at.alias("first"), F.slice(words, at + 1, F.lit(2 * size)).alias("block")))


def notice_matches(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.9, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every block that holds enough words of a notice: keys, first (its first word, from 0), label, notice, score.

    notices are (label, lower-case words set apart by spaces).  score is the share of the notice's
    distinct words in the block.  A null text has no blocks, and an empty table gives no rows.
    """
    sets = [(label, text, set(text.split())) for label, text in notices]
    order = word_order(docs, sorted(set().union(*[s for _, _, s in sets])))
    rows = []
    for label, text, words in sets:
        ranked, least = [w for w in order if w in words], math.ceil(containment * len(words) - 1e-9)
        size = _block_size(len(text.split()))
        rows += [(size, label, text, ranked, least, place, word) for place, word in enumerate(ranked[: len(ranked) - least + 1])]
    table = docs.sparkSession.createDataFrame(rows, "size int, label string, notice string, ranked array<string>, least int, place int, word string")
    prefixes = sorted({r[-1] for r in rows})
    rare = rf"(?i)(?<!{_LETTER})({'|'.join(prefixes)})(?!{_LETTER})"
    texts = docs.where(F.col("text").rlike(rare)).select(*keys, F.filter(_words(F.col("text")), lambda w: w != "").alias("words"))
    blocks = texts.select(*keys, F.explode(F.flatten(F.array(*[_blocks(F.col("words"), n) for n in sorted({r[0] for r in rows})]))).alias("b"))
    near = blocks.where(F.arrays_overlap("b.block", _strings(prefixes)))
    held = near.select(*keys, "b.size", "b.first", F.array_intersect(_strings(order), F.col("b.block")).alias("held"))
    seeds = held.select("*", F.explode(F.array_intersect("held", _strings(prefixes))).alias("word"))
    left = F.least(F.size("ranked") - F.col("place"), F.size("held") - F.array_position("held", F.col("word")) + 1)
    found = seeds.join(table, ["size", "word"]).where((F.size("held") >= F.col("least")) & (F.col("place") + left >= F.col("least")))
    shared = F.size(F.array_intersect("ranked", "held"))
    return found.where(shared >= F.col("least")).select(*keys, "first", "label", "notice", (shared / F.size("ranked")).alias("score")).distinct()


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row per document with its license phrases and the labels of its notices.

    n_words; n_base, first_word, last_word: number of phrases ("mit license", "apache
    license", "general public license") and the word positions at which the first and last
    begin, null without one; base_labels, labels: distinct, sorted, joined by commas, empty
    without any; score: 1 with a phrase, else the best share of a notice found, else 0.
    A null text counts as empty.  Rows that share an id are judged apart; an empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    hit = text.rlike(_PHRASE)
    count = lambda part: F.regexp_count(part, F.lit(f"{_LETTER}+")).cast("long")
    around = F.split(text, _PHRASE, -1)
    phrases = F.regexp_extract_all(text, F.lit(_PHRASE), F.lit(0))
    kinds = F.transform(phrases, lambda p: F.when(p.rlike("(?i)^mit"), "mit").when(p.rlike("(?i)^apache"), "apache").otherwise("gpl"))
    mark = F.xxhash64("text")
    base = docs.select(id_column, mark.alias("_mark"), count(text).alias("n_words"), F.when(hit, F.struct(
        F.size(phrases).cast("long").alias("n"), count(around[0]).alias("first"),
        (count(F.element_at(around, -1)) + count(F.element_at(phrases, -1))).alias("rest"),
        F.array_sort(F.array_distinct(kinds)).alias("labels"))).alias("b"))
    marked = docs.select(F.col(id_column).alias("_id"), mark.alias("_text"), "text")
    notices = notice_matches(marked, keys=("_id", "_text"), **options).groupBy("_id", "_text").agg(F.collect_set("label").alias("more"), F.max("score").alias("best"))
    none = F.array().cast("array<string>")
    own = F.coalesce("b.labels", none)
    return base.join(notices, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("_text")), "left").select(
        id_column, "n_words", F.coalesce("b.n", F.lit(0).cast("long")).alias("n_base"), F.col("b.first").alias("first_word"),
        (F.col("n_words") - F.col("b.rest")).alias("last_word"), F.array_join(own, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("b").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
