"""Near-duplicate vectors by p-stable hashing.

Equal vectors stand together as one class. Each of several tables hashes the
normalised vectors by random Gaussian projections, shifted and rounded down to
multiples of a width, so that vectors at a small Euclidean distance often share
a bucket. Vectors that share one are compared by their exact cosine in double
precision.

More vectors take more projections, which keep the buckets of unrelated vectors
small, and more tables, which keep the chance to find a link: 97 % at the least
cosine, more above it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.llm.blocks import blocks
from focuslens.llm.components import components
from focuslens.session import written

WIDTH = 2.0
# Unrelated vectors expected in a bucket, and the chance to miss a link at the least cosine.
BUCKET = 256
MISSED = 0.03
# With fewer projections there would be so few tables that neighbours miss a vector all at once.
FEWEST = 6
# Vectors compared with a block at a time.
SLICE = 256


def same_step(cosine: float) -> float:
    """Chance that one projection rounds two unit vectors of this cosine to the same step."""
    ratio = WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def hash_plan(vectors: int, least: float) -> tuple[int, int]:
    """Projections a table and number of tables for so many vectors."""
    projections = max(FEWEST, math.ceil(math.log(max(vectors, 1) / BUCKET) / -math.log(same_step(0))))
    return projections, math.ceil(math.log(MISSED) / math.log1p(-same_step(least) ** projections))


def bucket_keys(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """One 64-bit bucket key per vector and table."""
    rng = np.random.default_rng([2004, units.shape[1]])
    lines = rng.standard_normal((units.shape[1], tables * projections))
    shift = rng.uniform(0, WIDTH, tables * projections)
    weights = rng.integers(0, 2**63, tables * projections, np.int64) | 1
    steps = np.floor((units @ lines + shift) / WIDTH).astype(np.int64)
    return (steps * weights).reshape(len(units), tables, projections).sum(axis=2)


def _hashed(batches, projections: int, tables: int):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = np.array([len(x) for x in table.column("embedding").to_pylist()])
        for size in np.unique(sizes):
            part = table.filter(pa.array(sizes == size)).combine_chunks()
            units = part.column("embedding").combine_chunks().flatten().to_numpy().astype(float).reshape(-1, size)
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))
                     for x in (units, bucket_keys(units, projections, tables))]
            yield pa.RecordBatch.from_arrays([*[part.column(c).combine_chunks() for c in ("vec_id", "copies")], *lists],
                                             ["vec_id", "copies", "unit", "keys"])


def _linked(table: pa.Table, least: float) -> pa.Table:
    """(vec_id, n_links, least_id) of the vectors of block i: the links to block
    j that this is the first common bucket of, copies counted, and the smallest
    id of the vector's group within the two blocks."""
    table = table.combine_chunks()
    ids, block, copies = (table.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
    units, keys = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("unit", "keys"))
    i, j, number = (table.column(c)[0].as_py() for c in ("i", "j", "number"))
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    links, group = np.zeros(len(ids), np.int64), ids.copy()
    for at in range(0, len(left), SLICE):
        rows = left[at:at + SLICE]
        a, b = np.nonzero(units[rows] @ units[right].T >= least)
        a, b = rows[a], right[b]
        new = a != b
        for earlier in range(number + 1):
            a, b = a[new], b[new]
            new = keys[a, earlier] != keys[b, earlier]
        np.add.at(links, a, copies[b])
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        for row, near in zip(a[starts], np.split(b, starts[1:]), strict=False):
            met = np.unique(np.append(group[near], group[row]))
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    some = left[links[left] > 0]
    return pa.table({"vec_id": ids[some], "n_links": links[some], "least_id": group[some]})


def vector_groups(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other vectors of at least the cosine ``least``;
    ``component_id`` is the smallest vec_id that links reach, and the row that
    bears it is ``kept``. Vectors that are null, empty or zero, hold null or
    non-finite components or have no vec_id link with nothing and stay. Only
    vectors of equal length are compared. Repeated rows count as one vector and
    get equal results. An empty table gives an empty result. Other columns are
    not read.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding")
    sane = written(rows.where(F.col("vec_id").isNotNull() & sound & some).dropDuplicates(["vec_id"]).select(
        "*", F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("check")), "vectors")
    classes = written(sane.groupBy("key", "check").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                      "vector-classes")
    projections, tables = hash_plan(classes.count(), least)
    firsts = sane.join(classes.select(F.col("node").alias("vec_id"), "copies"), "vec_id")
    hashed = written(firsts.select("vec_id", "copies", "embedding").mapInArrow(
        lambda batches: _hashed(batches, projections, tables),
        "vec_id long, copies long, unit array<double>, keys array<long>"), "vector-keys")
    placed = hashed.select("vec_id", F.size("unit").alias("size"), F.posexplode("keys").alias("number", "key")).select(
        "vec_id", "number", F.xxhash64("number", "size", "key").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(sizes, "bucket").join(hashed, "vec_id")
    found = written(blocks(members, "vec_id").applyInArrow(
        lambda table: _linked(table, least), "vec_id long, n_links long, least_id long"), "vector-links")
    links = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least_id").alias("b")))
    classes = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "key", "check", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    linked = sane.select("vec_id", "key", "check").join(classes, ["key", "check"]).drop("key", "check")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
