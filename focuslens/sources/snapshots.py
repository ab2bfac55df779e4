"""Snapshot sinks: id assignment, merges and new snapshot folders.

Plain Parquet has no in-place update, so every merge writes a complete new
snapshot folder and never overwrites the folder it reads from.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens.functions.core import ts_lit
from focuslens.session import checkpointed


def new_snapshot_path(base: str, name: str, as_of: datetime | None = None) -> str:
    stamp = (as_of or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/{name}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, base: str, name: str, as_of: datetime | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder and return its path."""
    path = new_snapshot_path(base, name, as_of)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Ids from here on are those of streamed rows; they stay exact in JSON numbers.
STREAMED_IDS = 1 << 52


def next_id(df: DataFrame, column: str) -> int:
    """One past the largest id in ``df`` that no stream gave (1 if there is none)."""
    top = df.where(F.col(column) < STREAMED_IDS).agg(F.max(column)).first()[0]
    return int(top or 0) + 1


def next_id_at(path: str, existing: DataFrame, column: str) -> int:
    """One past the largest id in ``existing`` and in the table that already
    stands at ``path``, if there is one."""
    first = next_id(existing, column)
    try:
        there = existing.sparkSession.read.schema(f"{column} bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return first
    return max(first, next_id(there, column))


def assign_ids(df: DataFrame, column: str, start: int, stable: bool = False) -> DataFrame:
    """Add dense, unique ids ``start, start+1, …``.

    The input is checkpointed first so its partitions are fixed; ids are then
    a per-partition offset (from a table of one row per partition) plus the
    row's position in its partition, which stays the same when a lost task is
    recomputed.  ``stable`` declares that ``df`` is already a
    narrow projection of checkpointed data (fixed partitions and row order),
    so no second checkpoint is written.
    """
    fixed = (df if stable else checkpointed(df)).withColumn("_pid", F.spark_partition_id())
    fixed = fixed.withColumn("_mono", F.monotonically_increasing_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = fixed.groupBy("_pid").agg(F.count("*").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(column, (F.lit(start) + F.col("_before") + local).cast("bigint"))
            .drop("_pid", "_mono", "_before"))


def merge_regime_snapshots(existing: DataFrame, regimes: DataFrame, as_of: datetime, snapshot_date) -> DataFrame:
    """Upsert (user, snapshot_date) rows: existing keys keep their id and
    created_at; new keys get new ids; other rows are untouched."""
    new = regimes.select("user_id", F.lit(snapshot_date).alias("snapshot_date"), "regime_label", "regime_score",
                         "details")
    keys = ["user_id", "snapshot_date"]
    old = existing.select("snapshot_id", *keys, "created_at")
    upd = new.join(old, keys, "left")
    kept = existing.join(new.select(*keys), keys, "left_anti")
    matched = upd.where(F.col("snapshot_id").isNotNull())
    fresh = assign_ids(upd.where(F.col("snapshot_id").isNull()).drop("snapshot_id"), "snapshot_id",
                       next_id(existing, "snapshot_id"))
    now = ts_lit(as_of)
    cols = ["snapshot_id", "user_id", "snapshot_date", "regime_label", "regime_score", "details", "created_at",
            "updated_at"]
    return (kept.select(*cols)
            .unionByName(matched.withColumn("updated_at", now).select(*cols))
            .unionByName(fresh.withColumn("created_at", now).withColumn("updated_at", now).select(*cols)))


EMBEDDING_COLUMNS = ["event_id", "user_id", "text_input", "embedding", "predicted_class", "confidence",
                     "used_fallback", "cluster_id", "classifier_version", "created_at", "updated_at"]


def merge_embeddings(existing: DataFrame, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Insert or replace by event_id; replaced rows keep created_at."""
    now = ts_lit(as_of)
    kept = existing.join(rows.select("event_id"), "event_id", "left_anti").select(*EMBEDDING_COLUMNS)
    created = existing.select("event_id", F.col("created_at").alias("_created"))
    up = (rows.join(created, "event_id", "left")
          .withColumn("created_at", F.coalesce("_created", now)).withColumn("updated_at", now)
          .select(*EMBEDDING_COLUMNS))
    return kept.unionByName(up)


EDGE_TABLE_COLUMNS = ["user_id", "source_label", "target_label", "weight", "transition_count", "avg_gap_minutes",
                      "positive_impact", "edge_id", "created_at", "updated_at"]


def replace_edges(existing: DataFrame, rebuilt: DataFrame, rebuilt_users: DataFrame, as_of: datetime) -> DataFrame:
    """Replace the graphs of ``rebuilt_users``; every other user keeps theirs."""
    now = ts_lit(as_of)
    kept = existing.join(rebuilt_users, "user_id", "left_anti").select(*EDGE_TABLE_COLUMNS)
    fresh = assign_ids(rebuilt, "edge_id", next_id(existing, "edge_id"))
    fresh = fresh.withColumn("created_at", now).withColumn("updated_at", now).select(*EDGE_TABLE_COLUMNS)
    return kept.unionByName(fresh)
