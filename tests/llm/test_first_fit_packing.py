"""First-fit packing against a plain search for room. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from focuslens.llm import first_fit_packing
from focuslens.llm.first_fit_packing import first_fit, pack_groups
from focuslens.llm.packing import token_pieces

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 3, 200])
def test_the_first_sequence_with_room_is_taken(n):
    rng = random.Random(n)
    sizes, used, want = sorted((rng.randrange(1, 101) for _ in range(n)), reverse=True), [], []
    for size in sizes:
        place = next((i for i, x in enumerate(used) if x + size <= 100), len(used))
        used += [0] * (place == len(used))
        want.append((place, used[place]))
        used[place] += size
    assert list(zip(*first_fit(sizes, 100), strict=True)) == want


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(first_fit_packing, "GROUP", 40)
    rng = random.Random(3)
    texts = [(i % 190, " ".join(rng.choice(("tree", "é", "unbelievable")) for _ in range(rng.randrange(90)))) for i in range(200)]
    texts += [(500, None), (501, ""), (None, "a b"), (None, "a b"), (502, "long text " * 300)]
    docs = spark.createDataFrame([(*x, 5, "z") for x in texts], "doc_id long, text string, length int, sequence_id string")
    rows = pack_groups(token_pieces(docs, BPE, 64, end_id=0), 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64
    tokenizer, want = Tokenizer.from_file(BPE), []
    for name, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        want += [(name or 0, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids)) for a, b in zip(cuts, cuts[1:], strict=False)]
    got = rows[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].fillna(0).astype(int).itertuples(index=False, name=None)
    assert sorted(got) == sorted(want)
    assert rows.sequence_id.nunique() < 1.15 * rows.length.sum() / 64
    assert pack_groups(token_pieces(docs.where("false"), BPE)).count() == 0
