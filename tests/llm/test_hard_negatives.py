"""Hard negatives against all scores, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from focuslens.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, size string, slab string"


def expected(rows, positives=5, negatives=10) -> set:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points, found = np.floor(256 * np.array([r[1] for r in rows])), set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found |= {(int(ids[i]), int(ids[p]), n + 1, int(ids[j]), int(scores[p]), int(scores[j])) for n, j in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("size", [1, 3, 12])
def test_negatives_match_all_scores(spark, monkeypatch, size):
    for name, value in {"SLAB": 150, "ANCHORS": 20, "LEAF": 8, "FAN": 3}.items():
        monkeypatch.setattr(H, name, value)
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((500, size)).round(1)  # ties in single coordinates and in scores
    vectors[100:250] = vectors[0]  # many equal vectors
    rows = [(i, vector.tolist(), int(rng.integers(3))) for i, vector in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [float("nan")] * size, 1), (1020, [None] * size, 1), (1030, [], 1), (1040, [1.0] * size, None),
           (None, [1.0] * size, 1), (1050, [1.0] * (size + 20), 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *rows[:40], *odd]], SCHEMA)
    got = H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [1.0], 2, "", "")], SCHEMA)
    assert H.hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert H.hard_negatives(table, F.lit(False)).count() == 0
