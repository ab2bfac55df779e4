"""Transition graph between activities: transitions, weighted edges,
node influence scores and leverage recommendations.

Graph work is one hop, so it is all joins and grouped aggregates on edge
lists; no graph library is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions import text as T
from focuslens.functions.core import minutes_between, parse_metadata, round_half_up
from focuslens.functions.classify import activity_class
from focuslens.operators.timeline import drop_bucket, time_bucket, with_previous
from focuslens.sources.tables import lookback

EDGE_COLUMNS = ["user_id", "source_label", "target_label", "weight", "transition_count", "avg_gap_minutes",
                "positive_impact"]


def transitions(ev: DataFrame, as_of: datetime, days: int = C.GRAPH_LOOKBACK_DAYS,
                bucket_minutes: int = 60) -> DataFrame:
    """Consecutive lookback events per user, ordered by (start_time, event_id)."""
    meta = F.col("meta")
    e = (lookback(ev, as_of, days=days).withColumn("meta", parse_metadata("metadata"))
         .select("user_id", "event_id", "start_time",
                 T.graph_label(F.col("event_type"), meta).alias("label"),
                 (activity_class(F.col("event_type"), meta["classification"]) == "Productive").alias("productive")))
    e = drop_bucket(with_previous(e, ["user_id"], ["start_time", "event_id"], ["event_id", "start_time", "label"],
                                  time_bucket("start_time", bucket_minutes)))
    return e.where(F.col("prev").isNotNull()).select(
        "user_id", F.col("prev.event_id").alias("source_event_id"), F.col("event_id").alias("target_event_id"),
        F.col("prev.label").alias("source_label"), F.col("label").alias("target_label"),
        minutes_between(F.col("prev.start_time"), F.col("start_time")).alias("gap_minutes"),
        F.col("productive").alias("target_productive"))


def influence_edges(trans: DataFrame) -> DataFrame:
    """Per (source, target): count, mean gap, productive share and weight."""
    g = trans.groupBy("user_id", "source_label", "target_label").agg(
        F.count("*").alias("c"), F.avg("gap_minutes").alias("gap"),
        F.avg(F.col("target_productive").cast("double")).alias("share"))
    weight = F.col("c") * (0.7 + 0.3 * F.col("share")) / F.greatest(F.col("gap"), F.lit(1.0))
    return g.select("user_id", "source_label", "target_label", round_half_up(weight, 6).alias("weight"),
                    F.col("c").cast("int").alias("transition_count"),
                    round_half_up("gap", 2).alias("avg_gap_minutes"), round_half_up("share", 4).alias("positive_impact"))


def _ranked_edges(edges: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("weight").desc(), "source_label", "target_label")
    return edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_edges(edges: DataFrame, k: int = C.TOP_EDGES) -> DataFrame:
    return _ranked_edges(edges, k).select("user_id", F.col("rank").cast("int"), "source_label", "target_label",
                                          "weight", "transition_count", "positive_impact")


def scored_edges(edges: DataFrame, k: int = C.SCORED_EDGES, salts: int = 16) -> DataFrame:
    """Each user's k heaviest edges, the part of the graph that is scored.

    Exact in two steps: rank within (user, salt) groups, each holding about
    1/salts of a user's edges, and keep each group's top k; the user's top k
    is always among those candidates, at most salts × k per user, which are
    then ranked per user.  No task sorts one account's whole graph.
    """
    salt = F.pmod(F.xxhash64("source_label", "target_label"), F.lit(salts))
    order = [F.col("weight").desc(), "source_label", "target_label"]
    first = (edges.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy("user_id", "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    return _ranked_edges(first, k).drop("rank")


def graph_nodes(scored: DataFrame) -> DataFrame:
    return (scored.select("user_id", F.explode(F.array("source_label", "target_label")).alias("label"))
            .distinct())


def node_scores(scored: DataFrame, k: int = C.TOP_NODES) -> DataFrame:
    """0.65·outgoing + 0.35·incoming weight per label; top k by rounded score."""
    ends = scored.select("user_id", F.explode(F.array(
        F.struct(F.col("source_label").alias("label"), (0.65 * F.col("weight")).alias("w")),
        F.struct(F.col("target_label").alias("label"), (0.35 * F.col("weight")).alias("w")))).alias("e"))
    s = (ends.groupBy("user_id", F.col("e.label").alias("label"))
         .agg(round_half_up(F.sum("e.w"), 4).alias("score")))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "label")
    return (s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "label", "score"))


def leverage_recommendations(scored: DataFrame, scores: DataFrame, users: DataFrame | None = None,
                             anchors: int = C.LEVERAGE_ANCHORS, per_anchor: int = C.LEVERAGE_TARGETS) -> DataFrame:
    """For the top anchors, their up to ``per_anchor`` heaviest outgoing targets.
    With ``users``, those without a graph get one row that says so."""
    top = scores.where(F.col("rank") <= anchors)
    wt = Window.partitionBy("user_id", "source_label").orderBy(F.col("weight").desc(), "target_label")
    outs = (scored.join(top.select("user_id", F.col("label").alias("source_label")), ["user_id", "source_label"],
                        "left_semi")
            .withColumn("r", F.row_number().over(wt)).where(F.col("r") <= per_anchor)
            .groupBy("user_id", "source_label")
            .agg(F.sort_array(F.collect_list(F.struct("r", "target_label"))).alias("t")))
    j = (top.join(outs, (top.user_id == outs.user_id) & (top.label == outs.source_label), "left")
         .select(top.user_id, top.rank, top.label, top.score,
                 F.coalesce(F.transform(outs.t, lambda x: x["target_label"]),
                            F.array().cast("array<string>")).alias("targets")))
    out = j.select("user_id", F.lit("ok").alias("status"), F.col("rank").cast("int"), F.col("label").alias("anchor"),
                   F.col("score").alias("influence_score"), "targets",
                   F.size("targets").cast("int").alias("target_count"),
                   F.format_string("Working on '%s' most often leads to %d follow-up activities worth planning for.",
                                   F.col("label"), F.size("targets")).alias("message"))
    if users is None:
        return out
    empty = (users.join(scored.select("user_id").distinct(), "user_id", "left_anti")
             .select("user_id", F.lit("no_graph").alias("status"), F.lit(None).cast("int").alias("rank"),
                     F.lit(None).cast("string").alias("anchor"), F.lit(None).cast("double").alias("influence_score"),
                     F.lit(None).cast("array<string>").alias("targets"), F.lit(None).cast("int").alias("target_count"),
                     F.lit("No transition graph yet: log a few more activities.").alias("message")))
    return out.unionByName(empty)
