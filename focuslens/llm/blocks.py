"""Comparison of all rows of a bucket in pairs of blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one bucket that a task compares with as many others at a time.
BLOCK = 4096


def blocks(rows: DataFrame, name: str):
    """Group rows of ``bucket`` (with its size ``n``) by ordered pairs (i, j) of blocks.

    Every row has a ``block`` by the hash of its ``name``. The group (i, j)
    holds block i, whose rows are to be compared, and block j, with which they
    are. A bucket of one block makes one group.
    """
    count = F.ceil(F.col("n") / BLOCK).cast("int")
    others = F.sequence(F.lit(0), count - 1)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(name), count).cast("int"))
    pairs = F.array_union(F.transform(others, lambda x: F.struct(F.col("block").alias("i"), x.alias("j"))),
                          F.transform(others, lambda x: F.struct(x.alias("i"), F.col("block").alias("j"))))
    return rows.withColumn("pair", F.explode(pairs)).select("*", "pair.i", "pair.j").drop("pair").groupBy(
        "bucket", "i", "j")
