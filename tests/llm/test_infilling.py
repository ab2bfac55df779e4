"""Rearrangement for infilling against plain slicing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from focuslens.llm.infilling import SkipList, fill_in_middle, original_text, unit_widths

SCHEMA = "doc_id long, text string, n string, form string"


@pytest.mark.parametrize("n", [0, 1, 16, 17, 400, 5000])
def test_skip_list_adds_up_widths(n):
    rng = random.Random(n)
    widths = unit_widths("".join("é" * rng.randrange(9) + " " for _ in range(n)), r"é* ")
    assert len(widths) == n
    lanes = SkipList(widths)
    for rank in {0, n // 3, n // 2, max(n - 1, 0), n}:
        assert lanes.code_points(rank) == widths[:rank].sum()


def expected(name, text: str, cuts: list[int]) -> tuple:
    digest = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((cuts[a % len(cuts)], cuts[b % len(cuts)]))
    p, m, s = text[:low], text[low:high], text[high:]
    return ("spm", low, high - low, f"<S>{s}<P>{p}<M>{m}") if d % 100 < 20 else ("psm", low, high - low, f"<P>{p}<S>{s}<M>{m}")


def test_documents_are_cut_and_rebuilt(spark):
    texts = [(i, f"é{i} 😀\n<\x00>" * (i % 40)) for i in range(300)]
    texts += [(1, "again"), (1, "again"), (None, "no name"), (400, None), (401, ""), (402, "a <P> b"), (403, "<P<S"), (404, "x" * 300_000)]
    docs = spark.createDataFrame([(i, text, "other", "column") for i, text in texts], SCHEMA)
    rows = fill_in_middle(docs).withColumn("restored", original_text()).collect()
    want = [(i, len(text or ""), *expected("" if i is None else i, text or "", list(range(len(text or "") + 1))), text or "")
            for i, text in texts]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_cuts_fall_between_words(spark):
    texts = [(i, " ".join(f"w{j}" for j in range(i))) for i in range(60)]
    rows = fill_in_middle(spark.createDataFrame(texts, "doc_id long, text string"), unit=r"\S+\s*").withColumn(
        "restored", original_text())
    for r in rows.collect():
        text = texts[r.doc_id][1]
        cuts = [*(m.start() for m in re.finditer(r"\S+", text)), len(text)]
        assert (r.n, r.restored) == (r.doc_id, text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, cuts)


def test_marks_that_could_run_together_are_refused(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    for marks in (("aa", "b", "c"), ("a", "a", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
