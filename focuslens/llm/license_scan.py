"""Licence notices in texts: fixed phrases, and passages close to known notices.

Passages are compared with notice templates as sets of words, whatever the line
ends between them. A run of words a little longer than a template matches it when
it holds at least 80 % of the template's words and those that tell it from similar
ones. To find such runs, texts are cut into overlapping blocks. Words are put in order of how many documents hold them,
rarest first: a match must then share one of the first few words of block and
template (prefix), have enough words (length), and have enough words left after
the shared one (position). In the blocks that remain every run is counted exactly.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslens.session import written

# Phrases that always give a label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of widely used licence notices, each with the words that tell it from its relatives: those that a match
# must hold, and those that it must not.
NOTICES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation", "gnu", "lesser library affero"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "lesser", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "", "organization unicode font"),
    ("mit", "Released under the MIT License", "mit", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", "", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "attribution", "sharealike share noncommercial commercial noderivatives noderivs derivative"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     "sharealike", "noncommercial commercial"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work",
     "waived", ""),
)
CONTAINED = 0.8
# Words are ASCII letters and digits and all characters beyond ASCII; this stands between them.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text):
    return F.array_remove(F.split(text, BETWEEN), "")


def _lower(text):
    return F.translate(text, UPPER, LOWER)


def _texts(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _run(notice: str, contained: float) -> int:
    """Number of words within which a notice must stand, a few foreign ones included."""
    return math.ceil(len(re.findall(r"[0-9A-Za-z]+", notice)) / contained)


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of texts in which each word's letters stand, rarest first."""
    held = docs.select(F.lower("text").alias("low")).agg(
        *[F.count_if(F.contains("low", F.lit(word))).alias(word) for word in vocabulary]).first()
    return sorted(vocabulary, key=lambda word: (held[word], word))


def _holds_any(words):
    """Whether the lower-cased text holds the letters of one of the words: a cheap first look."""
    found = F.lit(False)
    for word in sorted(words):
        found |= F.contains("low", F.lit(word))
    return found


def scan_licenses(docs: DataFrame, notices=NOTICES, contained: float = CONTAINED) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the outermost. ``score`` is 1 where a phrase stands, else
    the largest share of a notice found in one passage, else 0. A null or empty
    text has no words and no labels (empty strings). Rows stand for themselves,
    so null and repeated doc_ids change nothing. Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = [(label, set(re.findall(r"[0-9a-z]+", text.lower()))) for label, text, *_ in notices]
    order = word_order(docs, sorted(set().union(*(words for _, words in sets))))
    index = []
    for number, (label, words) in enumerate(sets):
        need = math.ceil(contained * len(words))
        ranked = [w for w in order if w in words]
        _, text, must, never = notices[number]
        rest = (ranked, _run(text, contained), must.split(), never.split())
        index += [(word, place, number, label, len(words), need, *rest) for place, word in
                  enumerate(ranked[:len(words) - need + 1])]

    rare = {row[0] for row in index}
    step = max(_run(text, contained) for _, text, *_ in notices)
    fewest = min(row[5] for row in index)
    # Any run of at most ``step`` words lies within one block.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size("all_words") / step).cast("int")),
                         lambda i: F.slice("all_words", i * step + 1, 2 * step - 1))
    blocks = F.filter(blocks, lambda block: F.arrays_overlap(_texts(sorted(rare)), block))
    blocks = F.filter(blocks, lambda block: F.size(F.array_intersect(_texts(order), block)) >= fewest)
    openings = {phrase.split()[0] for phrase in PHRASES}
    phrase = _holds_any(openings) & F.col("text").rlike(rf"(?i)(?:{'|'.join(openings)}){BETWEEN}")
    rows = docs.withColumns({"low": F.lower("text"), "all_words": _words(_lower(F.col("text")))}).select(
        "doc_id", F.size("all_words").cast("long").alias("n_words"), F.when(phrase, F.col("all_words")).alias("words"),
        F.when(_holds_any(rare), blocks).alias("blocks"))
    places = F.when(F.size("words") > 0, F.array(*[_places(phrase.split()) for phrase in PHRASES]))
    rows = rows.withColumn("places", places).withColumn("all", F.flatten("places"))
    labels = F.array_compact(F.array(*[F.when(F.size(F.col("places")[i]) > 0, label)
                                       for i, label in enumerate(PHRASES.values())]))
    rows = written(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        F.greatest(F.size("all"), F.lit(0)).cast("long").alias("n_base"), F.array_min("all").cast("long").alias("first_word"),
        F.array_max("all").cast("long").alias("last_word"),
        F.coalesce(labels, F.array().cast("array<string>")).alias("own"), "blocks"), "license-blocks")

    matches = _matches(rows, order, index).groupBy("row").agg(
        F.collect_set("label").alias("near"), F.max("share").alias("share"))
    every = F.array_union("own", F.coalesce("near", F.array().cast("array<string>")))
    return rows.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join(F.array_sort("own"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _places(phrase: list[str]):
    """The places at which the words of a phrase stand one after another."""
    def stands(at):
        here = F.lit(True)
        for i, word in enumerate(phrase):
            here &= F.coalesce(F.get("words", at + i) == word, F.lit(False))
        return here

    return F.filter(F.sequence(F.lit(0), F.size("words") - 1), stands)


def _matches(rows: DataFrame, order: list[str], index: list[tuple]) -> DataFrame:
    """(row, label, share) of every block and notice that match."""
    names = ("word", "place", "notice", "label", "size", "need", "notice_words", "run", "must", "never")
    entries = F.array(*[F.struct(*[
        (_texts(value) if isinstance(value, list) else F.lit(value)).alias(name)
        for name, value in zip(names, entry, strict=True)]) for entry in index])
    # As many rows as the notices have prefix words, whatever the data.
    prefixes = F.broadcast(rows.sparkSession.range(1).select(F.inline(entries)))
    blocks = rows.select("row", F.explode("blocks").alias("block")).withColumn(
        "block_words", F.array_intersect(_texts(order), "block"))
    hits = blocks.select("*", F.posexplode("block_words").alias("block_place", "word")).join(prefixes, "word")
    left = F.least(F.col("size") - F.col("place"), F.size("block_words") - F.col("block_place"))
    shared = F.array_intersect("block_words", "notice_words")
    # Of several shared words the rarest stands for the pair, so that its runs are counted once.
    hits = hits.where((F.size("block_words") >= F.col("need")) & (left >= F.col("need"))).where(
        (F.size(shared) >= F.col("need")) & (F.get(shared, F.lit(0)) == F.col("word")))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - F.col("run") + 1))
    most = F.array_max(F.transform(starts, lambda at: _held(F.slice("block", at, F.col("run")))))
    return hits.select("row", "label", "need", "size", most.alias("most")).where("most >= need").select(
        "row", "label", (F.col("most") / F.col("size")).alias("share"))


def _held(run: Column) -> Column:
    """How many of the notice's words a run holds; 0 if it belongs to a relative."""
    own = (F.size(F.array_except("must", run)) == 0) & (F.size(F.array_intersect("never", run)) == 0)
    return F.when(own, F.size(F.array_intersect("notice_words", run))).otherwise(0)
