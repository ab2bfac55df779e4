"""Reading the Parquet tables and bounded scans of them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslens.functions.core import ts_lit

TABLES = ("profiles", "focus_samples", "activity_events", "interventions", "payloads", "decision_posts",
          "llm_responses", "activity_embeddings", "regime_snapshots", "influence_edges")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table (a Parquet file or folder) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def users_of(profiles: DataFrame) -> DataFrame:
    """The user key of every account, including those that never log."""
    return profiles.select("user_id")


# Partition column of event tables written by ingest: the UTC date of start_time.
DATE_PARTITION = "event_date"


def _prune(df: DataFrame, column: str, start: datetime | None, end: datetime) -> DataFrame:
    """Also bound the UTC date partition, when the table has one, so whole
    folders are skipped before any file is opened."""
    if column != "start_time" or DATE_PARTITION not in df.columns:
        return df
    cond = F.col(DATE_PARTITION) <= F.lit(end.date())
    if start is not None:
        cond = cond & (F.col(DATE_PARTITION) >= F.lit(start.date()))
    return df.where(cond)


def until(df: DataFrame, as_of: datetime, column: str = "start_time") -> DataFrame:
    """Rows at or before ``as_of``; the bound is on the raw UTC column so it
    reaches the Parquet reader as a pushed filter."""
    return _prune(df, column, None, as_of).where(F.col(column) <= ts_lit(as_of))


def lookback(df: DataFrame, as_of: datetime, days: float | None = None, hours: float | None = None,
             column: str = "start_time") -> DataFrame:
    """Rows with ``as_of - interval <= column <= as_of``."""
    span = timedelta(days=days or 0, hours=hours or 0)
    return between(df, as_of - span, as_of, column)


def between(df: DataFrame, start: datetime, end: datetime, column: str = "start_time") -> DataFrame:
    """Rows with ``start <= column <= end``."""
    return _prune(df, column, start, end).where((F.col(column) >= ts_lit(start)) & (F.col(column) <= ts_lit(end)))
