"""Counts, cuts and checksums against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from focuslens.llm.license_scan import scan_licenses
from focuslens.llm.packing import token_pieces
from focuslens.llm.quality_rules import with_measures
from focuslens.llm.shards import shard_cuts
from focuslens.llm.storage import storage_uri
from focuslens.llm.toxicity import toxicity_report

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def quality_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b", "é😀", "#x", " ", "  ", "\n", "\t", "\u00a0", "\r\n", "c d"], k=rng.randrange(300)))
             for _ in range(80)]
    rows = with_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        i: quality_counts(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("seed", range(3))
def test_no_cut_has_a_smaller_capacity(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 5, 30]) for _ in range(14)]
    row = shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "unit int, size long"), [0] * 4).first()
    loads = lambda cuts: [sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True)]
    assert row.capacity == min(max(loads(cuts)) for cuts in combinations(range(1, len(sizes)), 3))
    assert len(row.cuts) <= 3 and max(loads(row.cuts)) <= row.capacity


def test_pieces_hold_the_ids_of_the_library(spark):
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(50)}" for _ in range(n)) for n in (0, 1, 15, 16, 40, 200)]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), BPE, 32).collect()
    tokenizer = Tokenizer.from_file(BPE)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ends = np.cumsum([r.length for r in pieces])
        assert ends[-1] == len(ids) and [r.start for r in pieces] == [0, *ends[:-1]]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]


def test_licence_phrases(spark):
    rng = random.Random(3)
    words = [*{word for phrase in PHRASES for word in phrase.split()}, "Public", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(60)) for _ in range(60)]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(found))
                  if found[k:k + len(phrase.split())] == phrase.split()]
        want[i] = (len(found), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
                   ",".join(sorted({label for _, label in places})))
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want


def test_toxicity_learns_a_pair_of_terms(spark):
    """A text is toxic if it has both terms or neither. Weights that only add up are right on 84 % at most."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(4000):
        first, second = rng.random() < 0.6, rng.random() < 0.6
        words = rng.choices([f"word{k}" for k in range(30)], k=6) + ["alpha" if first else "gamma", "beta" if second else "delta"]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(first == second)))
    scored = toxicity_report(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").toPandas()
    assert np.mean([labels[i][1] == p for i, p in zip(scored.doc_id, scored.predicted, strict=True)]) > 0.9


def test_object_store_addresses_of_the_cluster_are_understood():
    assert [storage_uri(x) for x in ("s3a://b/k", "s3n://b/k", "s3://b/k", "file:/a/b", "file:///a/b", "hdfs://h/p")] == [
        "s3://b/k", "s3://b/k", "s3://b/k", "file:///a/b", "file:///a/b", "hdfs://h/p"]
