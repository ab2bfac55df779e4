"""Hard negatives for contrastive training, found in R-trees.

For an anchor, rows of its own label with high scores are positives, and rows of
other labels whose scores are a given share of a positive's are hard negatives.
Scores are inner products of vectors in whole steps, so that ties are exact.

All rows stand in R-trees packed by sort-tile-recursive: Spark cuts them into
slabs of bounded size along the first coordinate, and each slab is tiled along
the following ones. A node's box holds an interval for every coordinate, which
bounds the inner product of an anchor with any row below. Nodes are opened best
first; those outside the wanted scores or strictly below the last of the best
rows found so far are not.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslens.session import written

# Rows of a slab, anchors searched at a time, rows of a leaf, children of a node.
SLAB = 16_384
ANCHORS = 10_000
LEAF = 128
FAN = 16

RANGES = "array<struct<positive_id:long,positive_score:long,low:double,high:double>>"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def tiles(points: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Cut rows into leaves: sorted along one coordinate, cut into slices, and each of them along the next."""
    pages = -(-len(rows) // LEAF)
    if pages <= 1:
        yield rows
        return
    slices = int(np.ceil(pages ** (1 / (points.shape[1] - axis))))
    rows, step = rows[np.argsort(points[rows, axis], kind="stable")], -(-pages // slices) * LEAF
    for start in range(0, len(rows), step):
        yield from tiles(points, rows[start:start + step], axis + 1)


class BoxTree:
    """An R-tree over points with ids and labels."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        leaves = list(tiles(points, np.arange(len(points))))
        order = np.concatenate(leaves)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        starts = self.ends - [len(x) for x in leaves]
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, anchor: np.ndarray, name: int, label: int, same: bool, lows: np.ndarray, highs: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores from ``lows`` to ``highs``, the ids and scores of the first k rows in it whose label
        is, or is not, that of the anchor. Higher scores come first, ties by smaller id."""
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(lows)
        least = np.full(len(lows), -np.inf)  # the score of the kth best row of each range
        queue: list[tuple[float, int, int]] = []

        def offer(level: int, first: int, last: int) -> None:
            low, high = (x[first:last] for x in self.levels[level])
            top, bottom = (high @ plus + low @ minus)[:, None], (low @ plus + high @ minus)[:, None]
            reach = np.minimum(top, highs)
            reach = np.where((top >= lows) & (bottom <= highs) & (reach >= least), reach, -np.inf).max(axis=1)
            for node in np.flatnonzero(reach > -np.inf).tolist():
                heapq.heappush(queue, (-reach[node], level, first + node))

        offer(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= least.min():
            _, level, node = heapq.heappop(queue)
            if level:
                offer(level - 1, node * FAN, (node + 1) * FAN)
                continue
            rows = slice(self.ends[node - 1] if node else 0, self.ends[node])
            scores, ids = self.points[rows] @ anchor, self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != name)
            for i in range(len(lows)):
                new = fits & (scores >= max(lows[i], least[i])) & (scores <= highs[i])
                if new.any():
                    ids_i, scores_i = np.append(best[i][0], ids[new]), np.append(best[i][1], scores[new])
                    order = np.lexsort((ids_i, -scores_i))[:k]
                    best[i] = ids_i[order], scores_i[order]
                    if len(order) == k:
                        least[i] = best[i][1][-1]
        return best


def _points(table: pa.Table, scale: int) -> np.ndarray:
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(len(table), -1)


def _best_rows(rows: pa.Table, anchors: pa.Table, scale: int, same: bool, k: int) -> pa.Table:
    """The best rows of one slab for each of its anchors' ranges."""
    found = []
    if len(rows) and len(anchors):
        rows, anchors = rows.combine_chunks(), anchors.combine_chunks()
        tree = BoxTree(_points(rows, scale), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy())
        points = _points(anchors, scale)
        for point, name, label, ranges in zip(points, *(anchors.column(c).to_pylist() for c in ("vec_id", "label", "ranges")),
                                              strict=True):
            lows, highs = (np.array([x[side] for x in ranges]) for side in ("low", "high"))
            for x, (ids, scores) in zip(ranges, tree.best(point, name, label, same, lows, highs, k), strict=True):
                found += [(name, x["positive_id"], x["positive_score"], i, int(s)) for i, s in zip(ids.tolist(), scores, strict=True)]
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(5)], names)


def _search(rows: DataFrame, anchors: DataFrame, slabs: int, blocks: int, scale: int, same: bool, k: int) -> DataFrame:
    """Search every slab for every anchor, in blocks of anchors, and keep the first k rows of each range."""
    keys = ["size", "slab", "block"]
    trees = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))))
    found = trees.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        lambda left, right: _best_rows(left, right, scale, same, k), FOUND)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for the rows of ``vectors`` (vec_id, embedding, label) that ``is_anchor`` selects.

    A component x counts as floor(scale * x). An anchor's positives are the first
    ``positives`` other rows of its label by score; its negatives for each of
    them are the first ``negatives`` rows of other labels that score from
    ``least_percent`` to ``most_percent`` of the positive's score, so a positive
    with a score below zero has none. Ties go to the smaller vec_id.

    Rows with a null vec_id, label, vector or component, a non-finite component
    or no components take no part. Only vectors of equal length are compared. Of
    rows that share a vec_id, the one with the least label and vector counts.
    Scores are exact up to 2^53. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*", F.size("row.embedding").alias("size")))
    slabs = -(-vectors.count() // SLAB) or 1
    rows = written(rows.repartitionByRange(slabs, "size", F.col("embedding")[0], "vec_id")
                   .withColumn("slab", F.spark_partition_id()), "vector-slabs")
    slabs = (rows.agg(F.max("slab")).first()[0] or 0) + 1
    anchors = written(rows.where(is_anchor).drop("slab"), "anchors")
    blocks = -(-anchors.count() // ANCHORS) or 1
    whole = F.from_json(F.lit('[{"low": "-Infinity", "high": "Infinity"}]'), RANGES)
    best = _search(rows, anchors.withColumn("ranges", whole), slabs, blocks, scale, True, positives).where("score >= 0")
    share = lambda percent: F.lit(percent) * F.col("score") / F.lit(100.0)
    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        share(least_percent).alias("low"), share(most_percent).alias("high"))).alias("ranges"))
    found = _search(rows, written(anchors.join(ranges, "vec_id"), "positives"), slabs, blocks, scale, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
