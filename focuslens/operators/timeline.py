"""Skew-safe neighbours and running counts along each user's timeline.

A window partitioned by ``user_id`` alone puts a whole account in one task,
and a shared account can hold a large share of all rows.  These helpers
partition the window by (user, time bucket) instead, and carry the values
across bucket edges through a small per-bucket table whose size is bounded
by the number of active buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_tl_bucket"
# Rows that one task of a partitioned timeline sorts, on average.
ROWS_PER_TASK = 250_000


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df if _B in df.columns else df.withColumn(_B, bucket)


def partition_by_bucket(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Add the bucket column and hash-partition by (keys, bucket) once, so the
    windows and any grouping that includes these columns reuse that partitioning
    instead of shuffling again.  The number of partitions follows the number of
    rows, which keeps the memory of each task the same however large the table."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return _with_bucket(df, bucket).repartition(tasks, *keys, _B)


def time_bucket(ts: str, minutes: int = 60) -> Column:
    """Whole ``minutes``-wide buckets since the epoch of a timestamp_ntz
    (independent of the session time zone).  Narrower buckets keep each
    window partition smaller for very busy accounts; the carry table grows
    with the number of active buckets."""
    return F.floor(F.timestamp_diff("MINUTE", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col(ts)) / minutes)


def hour_bucket(ts: str) -> Column:
    return time_bucket(ts, 60)


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str], bucket: Column,
                  name: str = "prev") -> DataFrame:
    """Add struct column ``name`` with ``cols`` of the previous row in
    (keys, order) order; null on each key's first row.

    ``bucket`` must be non-decreasing in ``order`` (e.g. the hour of the
    ordering timestamp).
    """
    df = _with_bucket(df, bucket)
    row = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*[F.col(c) for c in order])
    lasts = df.groupBy(*keys, _B).agg(F.max_by(row, order_key).alias("_tl_last"))
    carry = lasts.select(*keys, _B, F.lag("_tl_last").over(Window.partitionBy(*keys).orderBy(_B)).alias("_tl_carry"))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    return (df.join(carry, [*keys, _B], "left")
            .withColumn(name, F.coalesce(F.lag(row).over(w), F.col("_tl_carry")))
            .drop("_tl_carry"))


def drop_bucket(df: DataFrame) -> DataFrame:
    return df.drop(_B)


def _merged(df: DataFrame, by: list[str], order: list[str], value: str, start: str) -> DataFrame:
    """The first row of each run of equal ``value`` along ``order`` within ``by``.

    Each row stands for a stretch of ``n`` samples up to ``last``; one with an
    ``ended_at`` is complete, so the next row begins a run whatever its value.
    The first rows get the ``n``, ``last`` and ``ended_at`` of their run, and
    ``_tl_opens``, whether no row stands before it.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(F.col(value).alias("v"), "last", "ended_at")
    rows = df.withColumns({"_tl_prev": F.lag(row).over(w), "_tl_final": F.last(row).over(whole),
                           "_tl_before": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                           "_tl_all": F.sum("n").over(whole)})
    firsts = rows.where(F.col("_tl_prev").isNull() | F.col("_tl_prev.ended_at").isNotNull()
                        | ~F.col("_tl_prev.v").eqNullSafe(F.col(value)))
    following = F.struct(F.col(start).alias("start"), F.col("_tl_before").alias("before"), F.col("_tl_prev").alias("prev"))
    return (firsts.withColumn("_tl_next", F.lead(following).over(w))
            .withColumns({"n": F.coalesce("_tl_next.before", "_tl_all") - F.coalesce("_tl_before", F.lit(0)),
                          "last": F.coalesce("_tl_next.prev.last", "_tl_final.last"),
                          "ended_at": F.coalesce("_tl_next.prev.ended_at", "_tl_next.start", "_tl_final.ended_at"),
                          "_tl_opens": F.col("_tl_prev").isNull()})
            .drop("_tl_prev", "_tl_final", "_tl_before", "_tl_all", "_tl_next"))


def bucket_runs(df: DataFrame, keys: list[str], order: list[str], value: str, start: str, bucket: Column) -> DataFrame:
    """Runs of equal ``value`` (nulls equal) within each bucket: the columns of
    their first row, with ``n`` (the sum of column ``n``), ``last`` (the ``order``
    columns of their last row) and ``ended_at`` (``start`` of the row after it;
    null at the end of a bucket).  Rows without a key or bucket are left out.

    Windows over (keys, bucket) find them without a join or an aggregate, so the
    rows are shuffled once and sorted once."""
    parted = df if _B in df.columns else partition_by_bucket(df, keys, bucket)
    known = parted.dropna(subset=[*keys, _B]).withColumns(
        {"last": F.struct(*order), "ended_at": F.lit(None).cast(df.schema[start].dataType)})
    return _merged(known, [*keys, _B], order, value, start)


def joined_runs(parts: DataFrame, keys: list[str], order: list[str], value: str, start: str) -> DataFrame:
    """Runs along each key's whole timeline from those of ``bucket_runs``.

    Only the first and the last run of a bucket can go on in another one, so at
    most two rows per bucket are brought together; all others are complete.
    ``ended_at`` is null for the last run of each key. ``parts`` is read twice."""
    at_edge = F.col("_tl_opens") | F.col("ended_at").isNull()
    joined = _merged(parts.where(at_edge), keys, order, value, start)
    return parts.where(~at_edge).unionByName(joined).drop(_B, "_tl_opens")


def with_totals(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Add ``total_<value>`` for each of ``values``: its sum over the key's rows up to
    and including this one in ``order``. ``bucket`` must be non-decreasing in it."""
    df = _with_bucket(df, bucket)
    sums = df.groupBy(*keys, _B).agg(*[F.sum(v).alias(f"_tl_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, _B, *[F.coalesce(F.sum(f"_tl_{v}").over(before), F.lit(0)).alias(f"_tl_{v}") for v in values])
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(sums, [*keys, _B]).withColumns(
        {f"total_{v}": F.col(f"_tl_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    return out.drop(_B, *[f"_tl_{v}" for v in values])
