"""Archives and vector links against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from focuslens.llm import warc
from focuslens.llm.components import components
from focuslens.llm.vector_links import hash_plan, vector_groups


def test_archives_share_equal_payloads(spark):
    big = "é" * 700_000
    pages = [(5, "http://a b\r\n", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (1, "u", None), (None, "u", big)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_records(archives).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    whole = (1_400_000, digest(big))
    assert got == {5: (*whole, "revisit", 2), 2: (*whole, "response", None), None: (*whole, "revisit", 2),
                   3: (5, digest("short"), "response", None), 4: (5, digest("short"), "response", None),
                   1: (0, digest(""), "response", None)}
    chunks = warc.read_chunks(archives).where("page_id = 2").orderBy("chunk_no").collect()
    assert len(chunks) == 2 and b"".join(bytes(r.chunk) for r in chunks).decode() == big


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.05 * rng.standard_normal(16)).tolist()) for i in range(60)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0])]
    got = vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    assert got.n_links.loc[range(60)].tolist() == (near.sum(axis=1) - 1).tolist()
    assert all(got.component_id[i] == i % 12 for i in range(60))
    assert all(got.kept[i] and got.n_links[i] == 0 for i, _ in odd)


def test_equal_and_nearly_equal_vectors_count_all_links(spark):
    rng = np.random.default_rng(3)
    centre, other = rng.standard_normal((2, 24))
    rows = ([(i, other.tolist()) for i in range(3000)]
            + [(i, (centre + 0.01 * rng.standard_normal(24)).tolist()) for i in range(3000, 8000)])
    got = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.groupBy("component_id", "n_links").count().collect()} == {(0, 2999, 3000), (3000, 4999, 5000)}
    assert vector_groups(got.select("vec_id", F.array(F.lit(1.0)).alias("embedding")).where("false")).count() == 0


def test_most_links_at_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(4)
    units = np.linalg.qr(rng.standard_normal((2000, 64, 2)))[0]
    pairs = np.stack([units[:, :, 0], 0.901 * units[:, :, 0] + np.sqrt(1 - 0.901**2) * units[:, :, 1]], axis=1).reshape(-1, 64)
    got = vector_groups(spark.createDataFrame(list(enumerate(pairs.tolist())), "vec_id long, embedding array<double>")).toPandas()
    assert (got.n_links > 0).mean() > 0.95 and (got.component_id // 2 == got.vec_id // 2).all()


def test_share_of_compared_vectors_falls_with_their_number():
    shares = [tables * 0.486**projections for projections, tables in (hash_plan(10**i, 0.9) for i in range(5, 10))]
    assert all(2 * b < a for a, b in zip(shares, shares[1:], strict=False))


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
