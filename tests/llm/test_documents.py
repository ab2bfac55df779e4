"""Document operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from focuslens.llm.license_scan import scan_licenses
from focuslens.llm.near_duplicates import distinct_documents, near_duplicates
from focuslens.llm.packing import best_fit, pack, token_pieces
from focuslens.llm.piece_transducer import PieceTransducer, encode_pieces
from focuslens.llm.quality_rules import good_documents, quality_report
from focuslens.llm.shards import assign_shards
from focuslens.llm.token_files import pack_block, read_tokens, token_digests, unpack_block, write_token_files
from focuslens.llm.toxicity import civil_documents, toxicity_report

SCHEMA = "doc_id long, text string, lang string, kept string, score string"
LABELS = "doc_id long, quality int, toxic int"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    return [(7, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (9, " ".join(base).upper()),
            (1, None), (2, ""), (4, "  \n\t "), (5, "two words"), (6, "Two  WORDS"), (None, " ".join(base)),
            (8, "a   b\n \n c" + " x" * 3000), (10, "é😀 ﬁ z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "x", "y") for i, t in texts()], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_near_duplicates_link_small_changes_and_copies(docs, none):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(7, 3, False), (3, 3, True), (9, 3, False), (1, 1, True), (2, 2, True), (4, 4, True), (5, 5, True),
                   (6, 5, False), (None, None, True), (8, 8, True), (10, 10, True)}
    assert near_duplicates(none).count() == 0
    left = distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 5, 8, 10]


def test_filters_keep_columns_of_any_name(spark, docs):
    odd = docs.withColumnsRenamed({"kept": "a.b", "score": "row `x`"})
    few = spark.createDataFrame([(7, 1, 0)], LABELS)
    for left in (distinct_documents(odd), good_documents(odd, few), civil_documents(odd, few)):
        assert left.columns == odd.columns and {tuple(r)[3:] for r in left.collect()} == {("x", "y")}


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(900)}" for _ in range(150)] for _ in range(12)]
    rows = []
    for i in range(240):
        words = list(bases[i % 12])
        for _ in range(rng.randrange(9)):
            words[rng.randrange(150)] = f"x{rng.randrange(900)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    group = list(range(240))
    for a in range(240):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in range(240)}


def test_token_files_round_trip(docs, none):
    tokenizer = Tokenizer.from_file(BPE)
    files = write_token_files(docs, BPE)
    want = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in texts())
    assert sorted((r.doc_id or 0, r.ids) for r in read_tokens(files).collect()) == want
    start = 0
    for row, (_, ids) in zip(token_digests(files).orderBy("start").collect(), want, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_digests(write_token_files(none, BPE)).count() == 0


@pytest.mark.parametrize("ids", [[5], [7] * 9, [0, 2**32 - 1], list(range(300)) + [2**20, 2**31]])
def test_blocks_keep_outliers(ids):
    assert unpack_block(pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_packing_places_every_token_once(docs, none):
    rows = pack(token_pieces(docs, BPE, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(BPE)
    assert rows.length.sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False)) + 1 for _, t in texts())
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64
    assert rows[rows.piece > 0].length.eq(64).all()
    assert pack(token_pieces(none, BPE)).count() == 0


def test_best_fit_takes_the_fullest_sequence():
    heads, places = best_fit(np.array([7, 6, 3, 3, 1]), 10)
    assert heads.tolist() == [0, 1, 0, 1, 1] and places.tolist() == [0, 0, 7, 6, 9]


def test_pieces_equal_byte_pair_merging(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECES)
    for row in encode_pieces(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), PIECES).collect():
        assert row.ids == library.encode(dict(texts())[row.doc_id] or "") and row.same_text
    assert PieceTransducer(PIECES).decode(library.encode("  a  b ")) == "  a  b "


def test_shards_keep_equal_texts_together(docs, none):
    rows = assign_shards(docs, 3).toPandas()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert rows.groupby("text_crc32").shard.nunique().max() == 1 and len(rows) == len(texts())
    assert assign_shards(none).count() == 0


@pytest.mark.parametrize("copies", [130, 500])
def test_shards_beside_a_large_group_are_even(spark, copies):
    rows = [(i, f"text {max(i, copies):06}") for i in range(1000 + copies)]
    shards = assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sizes = sorted(shards.groupby("shard").doc_id.count())
    assert len(sizes) == 8 and sizes[-1] <= max(copies + 1, 1.1 * (1000 + copies) / 8) and sizes[0] > 0.9 * sum(sizes[:7]) / 7
    for _, slots in shards.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_licences_by_phrase_and_notice(spark, none):
    lines = ["x CC-BY y\nMIT, License", "Redistribution and use in source and binary forms with or without modification are "
             "permitted provided the following conditions are met", "mit licences", None]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert got == {0: (6, 2, 1, 4, "cc-by,mit", "cc-by,mit"), 1: (20, 0, None, None, "", "bsd"), 2: (2, 0, None, None, "", ""),
                   3: (0, 0, None, None, "", "")}
    assert scan_licenses(none).count() == 0


def test_licence_notices_wrapped_over_lines(spark):
    lines = ["word " * 50 + "\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software "
             "and associated documentation files (the Software), to deal", "Redistribution and use in source and binary forms, "
             "with or without\nmodification, are permitted provided that the following conditions\nare met:",
             "released words\n" + "under other words " * 9 + "the mit\n" + "and more words " * 9 + "license"]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {0: ("mit", 1.0), 1: ("bsd", 1.0), 2: ("", 0.0)}


def test_similar_licence_notices_are_told_apart(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    lines = {"Released under the BSD License": "", "Released under the MIT License": "mit", gnu.format(""): "gpl",
             "This program is free software: you can redistribute it and/or modify it " + gnu.format("Lesser "): "lgpl",
             work.format(""): "cc-by", work.format("-ShareAlike"): "cc-by-sa", work.format("-NonCommercial"): ""}
    rows = scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {list(lines)[r.doc_id]: r.labels for r in rows} == lines


def test_quality_cutoffs_need_enough_labels(spark, docs, none):
    few = spark.createDataFrame([(7, 1, 0), (8, 0, 0), (None, None, None)], LABELS)
    rows = {r.doc_id: r for r in quality_report(docs, few).collect()}
    assert rows[7].kept and not rows[8].kept and rows[8].n_repeat_words == 3000 and rows[1].base_failed
    assert quality_report(none, few).count() == 0
    many = [(i, " ".join(f"a{i}b{j}" + ("#$" if i % 4 == 0 else "") for j in range(60)), "en", "", "") for i in range(6000)]
    table = spark.createDataFrame(many, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(6000)], LABELS)
    kept = good_documents(table, labels)
    assert kept.columns == docs.columns and kept.count() == 4500 and kept.where("doc_id % 4 = 0").count() == 0


def test_quality_cutoffs_hold_in_languages_with_few_labels(spark):
    rows = [(i, " ".join(f"a{i}b{j}" + "#" * (i % 5 == 0) for j in range(60)), f"l{i % 4}", "", "") for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(1200)], LABELS)
    kept = {r.doc_id for r in good_documents(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert kept == {i for i in range(1200) if i % 5}


def test_toxicity_on_held_out_texts(spark, docs, none):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices([f"word{k}" for k in range(200)], k=30) + ["nastyword"] * (i % 3 == 0)), "", "", "")
            for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], LABELS)
    scored = toxicity_report(spark.createDataFrame(rows, SCHEMA), labels).where("held_out").toPandas()
    assert ((scored.doc_id % 3 == 0) == (scored.predicted == 1)).mean() > 0.95
    assert civil_documents(docs, labels.where("false")).count() == docs.count()
    assert toxicity_report(none, labels).count() == 0
