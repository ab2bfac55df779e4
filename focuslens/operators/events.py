"""Per-event projections: class, flags, local time, labels, text.

All are narrow (no shuffle): one output row per input event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions import classify as K
from focuslens.functions import text as T
from focuslens.functions.core import local_time, parse_metadata
from focuslens.functions.vectors import with_hash_embedding


def enrich(ev: DataFrame, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Add parsed metadata, class and local time columns used downstream."""
    meta = parse_metadata("metadata")
    lt = local_time(F.col("start_time"), tz)
    return (ev.withColumn("meta", meta)
            .withColumn("class", K.activity_class(F.col("event_type"), F.col("meta.classification")))
            .withColumn("local_time", lt)
            .withColumn("local_date", F.to_date("local_time"))
            .withColumn("hour", F.hour("local_time"))
            .withColumn("weekday", F.weekday("local_time")))


def _with_meta(ev: DataFrame) -> DataFrame:
    """Parse the metadata once per row into its own column (a projection
    that reads a parsed field several times would otherwise parse again)."""
    return ev if "meta" in ev.columns else ev.withColumn("meta", parse_metadata("metadata"))


def classify_event(ev: DataFrame) -> DataFrame:
    meta = parse_metadata("metadata")
    return ev.select("event_id", "user_id",
                     K.activity_class(F.col("event_type"), meta["classification"]).alias("class"))


def activity_flags(ev: DataFrame) -> DataFrame:
    ev = _with_meta(ev)
    meta = F.col("meta")
    return ev.select("event_id", "user_id",
                     K.productive_flag(F.col("event_type"), meta["classification"]).alias("is_productive"),
                     K.waste_flag(F.col("event_type"), meta["classification"]).alias("is_waste"))


def filter_by_type(ev: DataFrame, tokens=C.FOCUSED_WORK_TOKENS) -> DataFrame:
    return ev.where(K.type_matches(F.col("event_type"), tokens)).select("event_id", "user_id", "event_type")


def local_time_features(ev: DataFrame, tz: str = C.DEFAULT_TZ) -> DataFrame:
    lt = local_time(F.col("start_time"), tz)
    return ev.select("event_id", "user_id", lt.alias("local_time"), F.to_date(lt).alias("local_date"),
                     F.hour(lt).alias("hour"), F.weekday(lt).alias("weekday"))


def with_class_minutes(ev: DataFrame) -> DataFrame:
    """Productive and waste minutes by class, and focus as a double."""
    if "class" not in ev.columns:
        ev = ev.withColumn("class", K.activity_class(F.col("event_type"), parse_metadata("metadata")["classification"]))
    return (ev.withColumn("productive_minutes",
                          F.when(F.col("class") == "Productive", F.col("duration_minutes")).otherwise(F.lit(0)))
            .withColumn("waste_minutes", F.when(F.col("class") == "Waste", F.col("duration_minutes")).otherwise(F.lit(0)))
            .withColumn("focus_value", F.col("focus_score").cast("double")))


def class_minutes(ev: DataFrame) -> DataFrame:
    return with_class_minutes(ev).select("event_id", "user_id", "productive_minutes", "waste_minutes",
                                         "focus_value")


def activity_label(ev: DataFrame) -> DataFrame:
    ev = _with_meta(ev)
    meta = F.col("meta")
    return ev.select("event_id", "user_id",
                     T.graph_label(F.col("event_type"), meta).alias("graph_label"),
                     T.rollup_label(F.col("event_type"), meta, F.col("metadata")).alias("rollup_label"),
                     T.rollup_app(meta, F.col("metadata")).alias("rollup_app"))


def with_event_text(ev: DataFrame) -> DataFrame:
    had_meta = "meta" in ev.columns
    ev = _with_meta(ev)
    out = ev.withColumn("text", T.event_text(F.col("event_type"), F.col("meta"), F.col("metadata")))
    return out if had_meta else out.drop("meta")


def event_text(ev: DataFrame) -> DataFrame:
    return with_event_text(ev).select("event_id", "user_id", "text")


def keyword_fallback(ev: DataFrame) -> DataFrame:
    fb = K.keyword_fallback(F.col("text"))
    return with_event_text(ev).select("event_id", "user_id", fb["class"].alias("class"),
                                      fb["confidence"].alias("confidence"))


def hash_embed(ev: DataFrame, dim: int = C.HASH_DIM) -> DataFrame:
    return with_hash_embedding(with_event_text(ev), "text", "embedding", dim).select("event_id", "user_id",
                                                                                      "embedding")
