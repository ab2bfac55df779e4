"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.session import written


def _hooked(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour: the
    larger neighbours, or (``smaller_only``) the smaller ones and the node."""
    both = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(least, "a")
    if smaller_only:
        pairs = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    else:
        pairs = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return pairs.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is
    the smallest node that links reach. Links to itself or to null are ignored.

    Each step writes its links as a table, so lineage stays short; the number
    of steps grows with the logarithm of the longest chain.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        edges = written(_hooked(_hooked(edges, False), True), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
