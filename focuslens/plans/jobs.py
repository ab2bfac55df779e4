"""Scheduled jobs: compose operators, write outputs as new snapshot folders.

Each job takes its input DataFrames, the reporting instant and an output
base folder, writes what it produces under that base, and returns the
DataFrame its caller reports (read back from what was written where the
output is a table).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import local_today
from focuslens.operators import dashboard as D
from focuslens.operators import features as FT
from focuslens.operators import graph as G
from focuslens.operators import insights as I
from focuslens.operators import replay as RP
from focuslens.operators import representation as R
from focuslens.operators import upkeep as U
from focuslens.operators.regime import detect_regime, regime_details
from focuslens.operators.sessions import sessionize
from focuslens.session import checkpointed, written
from focuslens.sources import ingest as IN
from focuslens.sources.snapshots import (assign_ids, merge_embeddings, merge_regime_snapshots, next_id_at,
                                         replace_edges, write_snapshot)
from focuslens.sources.tables import lookback


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def refresh_focus_features(ev: DataFrame, users: DataFrame, as_of: datetime, out_base: str,
                           tz: str = C.DEFAULT_TZ, days: int = C.FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Hourly: write the feature frame, the 24-hour quantile forecast and the
    anomaly risk; return the per-user feature-store summary."""
    spark = _spark(ev)
    frame_path = write_snapshot(FT.feature_frame(ev, as_of, tz, days), out_base, "feature_frame", as_of)
    frame = spark.read.parquet(frame_path)
    write_snapshot(FT.quantile_forecast(frame, as_of, tz), out_base, "quantile_forecast", as_of)
    split = FT.period_split(FT.daily_minutes(ev, as_of, tz, days))
    write_snapshot(FT.anomaly_risk(split, users), out_base, "anomaly_risk", as_of)
    return FT.feature_store_summary(frame, users, days)


def regime_snapshot_job(ev: DataFrame, users: DataFrame, existing: DataFrame, as_of: datetime, out_base: str,
                        tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Daily: upsert each user's regime for the local date of ``as_of``."""
    regimes = regime_details(detect_regime(ev, users, as_of, tz))
    merged = merge_regime_snapshots(existing, regimes, as_of, local_today(as_of, tz))
    path = write_snapshot(merged, out_base, "regime_snapshots", as_of)
    return _spark(ev).read.parquet(path)


def refresh_embeddings(ev: DataFrame, existing: DataFrame, users: DataFrame, as_of: datetime, out_base: str,
                       tz: str = C.DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Two-hourly: embed, classify and cluster lookback events and upsert
    them into the embedding table.  Writes a summary per user beside it.
    Returns (merged table, summary)."""
    vectors = R.with_busy(R.lookback_vectors(ev, as_of, tz))
    classified, clusters = R.representation(vectors)
    classified = checkpointed(classified)
    rows = R.embedding_rows(classified, clusters)
    path = write_snapshot(merge_embeddings(existing, rows, as_of), out_base, "activity_embeddings", as_of)
    summary = write_snapshot(R.representation_summary(classified, users), out_base, "representation_summary", as_of)
    return _spark(ev).read.parquet(path), _spark(ev).read.parquet(summary)


def rebuild_influence_graph(ev: DataFrame, existing: DataFrame, as_of: datetime, out_base: str,
                            days: int = C.GRAPH_LOOKBACK_DAYS, min_events: int = 2) -> tuple[DataFrame, DataFrame]:
    """Six-hourly: rebuild graphs of users with enough lookback events and
    keep the stored graph of the others.  Writes each user's status and edge
    count beside it.  Returns (edge table, status)."""
    counts = lookback(ev, as_of, days=days).groupBy("user_id").agg(F.count("*").alias("n"))
    rebuilt_users = counts.where(F.col("n") >= min_events).select("user_id")
    edges = G.influence_edges(G.transitions(ev, as_of, days)).join(rebuilt_users, "user_id", "left_semi")
    table = replace_edges(existing, edges, rebuilt_users, as_of)
    path = write_snapshot(table, out_base, "influence_edges", as_of)
    out = _spark(ev).read.parquet(path)
    users = counts.select("user_id").unionByName(existing.select("user_id")).distinct()
    status = (users.join(rebuilt_users.withColumn("ok", F.lit(True)), "user_id", "left")
              .join(out.groupBy("user_id").agg(F.count("*").alias("edge_count")), "user_id", "left")
              .select("user_id", F.when(F.col("ok"), "ok").otherwise("insufficient_data").alias("status"),
                      F.coalesce("edge_count", F.lit(0)).alias("edge_count")))
    return out, _spark(ev).read.parquet(write_snapshot(status, out_base, "graph_status", as_of))


def remove_resent_events(ev: DataFrame, embeddings: DataFrame, out_base: str) -> DataFrame:
    """Write the event table without resent copies, the embedding table without
    theirs, and the removed events with the event kept instead. Returns the
    cleaned events with the number of copies removed."""
    kept = checkpointed(U.distinct_events(ev))
    write_snapshot(kept.drop("copies_removed"), out_base, "activity_events")
    removed = _spark(ev).read.parquet(write_snapshot(U.removed_copies(ev, kept), out_base, "removed_events"))
    write_snapshot(embeddings.join(removed, "event_id", "left_anti").select(*embeddings.columns), out_base,
                   "activity_embeddings")
    return kept


def evaluate_recommendations(logs: DataFrame, ev: DataFrame, users: DataFrame, out_base: str,
                             tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Replay the recommender over the whole action log and write every judged
    log. Returns rewards per user, with and without a followed recommendation."""
    path = write_snapshot(RP.judged_logs(logs, ev, users, tz), out_base, "judged_logs")
    return RP.followed_rewards(_spark(ev).read.parquet(path), users)


def export_user_data(tables: dict[str, DataFrame], out_base: str) -> DataFrame:
    """Write everything stored about each user as compressed JSON lines in a
    folder per user. Returns the exported records, read back from there."""
    path = f"{out_base.rstrip('/')}/users"
    records = U.user_records(tables)
    U.write_user_files(records, path, "gzip")
    return U.read_user_files(_spark(records), path)


def append_events(events: DataFrame, existing_events: DataFrame, out_base: str, name: str = "activity_events",
                  stable: bool = False) -> str:
    """Give new rows fresh event ids and append them, partitioned by UTC date.

    Rows are range-partitioned by (date, user) first, so each task writes a
    contiguous slice (one or two dates) and the number of files stays near
    the number of tasks plus dates instead of tasks × dates.
    """
    path = f"{out_base.rstrip('/')}/{name}"
    with_ids = assign_ids(events, "event_id", next_id_at(path, existing_events, "event_id"), stable)
    (with_ids.repartitionByRange("event_date", "user_id")
     .write.mode("append").partitionBy("event_date").parquet(path))
    return path


def ingest_event_payloads(payloads: DataFrame, existing_events: DataFrame, as_of: datetime, out_base: str,
                          tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Validate payloads; append accepted events (new ids, UTC-date
    partitions) and write rejects with a reason to a quarantine folder."""
    v = checkpointed(IN.validate_event_bodies(payloads, as_of, tz))
    accepted = IN.accepted_events(v)
    append_events(IN.events_for_table(accepted), existing_events, out_base, stable=True)
    write_snapshot(IN.rejected(v, "payload_id"), out_base, "quarantine", as_of)
    return accepted


def ingest_decision_posts(posts: DataFrame, existing_logs: DataFrame, out_base: str) -> DataFrame:
    """Validate action-log posts; append accepted ones with new log ids and
    quarantine the rest."""
    v = checkpointed(IN.validate_decision_bodies(posts))
    accepted = v.where(F.col("reason").isNull()).select(
        "post_id", "user_id", "action", "context", "predicted_uplift", "reward", "accepted", "notes",
        F.col("received_at").alias("created_at"))
    path = f"{out_base.rstrip('/')}/interventions"
    rows = assign_ids(accepted.drop("post_id"), "log_id", next_id_at(path, existing_logs, "log_id"), stable=True)
    rows.write.mode("append").parquet(path)
    write_snapshot(IN.rejected(v, "post_id"), out_base, "quarantine", None)
    return accepted


def _line(body: str) -> Column:
    """A body as one line of text. JSON allows line breaks only between its
    tokens, where a space means the same."""
    return F.regexp_replace(F.coalesce(body, F.lit("")), r"[\r\n]+", " ")


def write_buffer(payloads: DataFrame, path: str) -> None:
    """Write a text buffer with one body per line, in payload_id order."""
    payloads.orderBy("payload_id").select(_line("body").alias("value")).write.mode("errorifexists").text(path)


def replay_buffer(payloads: DataFrame, buffer: str, existing_events: DataFrame, as_of: datetime, out_base: str,
                  new_buffer: str, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Replay a buffer through ingest: append accepted lines as events and
    write the other lines, unchanged and in order, as ``new_buffer``.

    A line holds the body alone; ``payloads`` (payload_id, user_id, body) tells
    who sent it. Whether a line is accepted depends on the body alone, so each
    distinct line is judged once. Returns one row per payload whose body is in
    the buffer, with ``accepted``.
    """
    lines = _spark(payloads).read.text(buffer).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    judged = checkpointed(IN.validate_event_bodies(lines.select("line").distinct(), as_of, tz, "line"))
    v = checkpointed(payloads.select("payload_id", "user_id", _line("body").alias("line")).join(judged, "line"))
    append_events(IN.events_for_table(IN.accepted_events(v)), existing_events, out_base, stable=True)
    refused = judged.where(F.col("reason").isNotNull()).select("line")
    (lines.join(refused, "line", "left_semi").orderBy("file", "block", "place").select("line")
     .write.mode("errorifexists").text(new_buffer))
    return v.select("payload_id", "user_id", F.col("reason").isNull().alias("accepted"))


def sessionize_samples(samples: DataFrame, existing_events: DataFrame, out_base: str) -> DataFrame:
    """Build sessions from samples and append them as events with new ids."""
    sessions = checkpointed(sessionize(samples))
    append_events(sessions.withColumn("focus_score", F.lit(None).cast("int"))
                  .withColumn("event_date", F.to_date("start_time")), existing_events, out_base, stable=True)
    return sessions


def user_dashboard(ev: DataFrame, users: DataFrame, responses: DataFrame, as_of: datetime,
                   tz: str = C.DEFAULT_TZ) -> DataFrame:
    """One row per user with the whole dashboard as nested columns and a
    JSON document.  Every nested list is bounded (7 days, 7×24 cells, 40
    activities, 24 hours), so the per-user collects stay small.  The week's
    events are read and classified once, and written as a narrow table from
    which all parts over the day and the week are derived."""
    week = written(D.with_activity(D.week_events(ev, as_of, tz)).select(
        "user_id", "event_type", "duration_minutes", "focus_score", "class", "local_time", "local_date", "hour", "label",
        "app"), "week-events")
    day = week.where(F.col("local_date") == F.lit(local_today(as_of, tz)))
    today = D.deep_work_today(day, users).join(D.best_focus_hour(day, users), "user_id").join(
        D.today_analysis(day, users), "user_id")
    streak = D.deep_work_streak(ev, users, as_of, tz)
    trend = D.weekly_trend(week, users, as_of, tz).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("local_date", "avg_focus", "total_minutes"))).alias("weekly_trend"))
    heat = D.focus_heatmap(week, users, as_of, tz)
    grid = (heat.groupBy("user_id", "day_index").agg(F.sort_array(F.collect_list(F.struct("hour", "avg_focus"))).alias("h"))
            .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day_index", F.transform("h", lambda x: x["avg_focus"]).alias("cells")))).alias("d"))
            .select("user_id", F.transform("d", lambda x: x["cells"]).alias("heatmap")))
    totals = D.class_totals(week, users)
    totals_doc = totals.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("class", "minutes"))).alias("class_totals"))
    top = D.top_activities(D.activity_rollup(week))
    top_doc = top.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "label", "app", "class", "minutes", "sessions"))).alias("top_activities"))
    drivers = D.top_drivers(top, users)
    shares = D.week_shares(totals)
    features = FT.feature_frame(ev, as_of, tz)
    forecast = FT.quantile_forecast(features, as_of, tz).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "ts_local", "p10", "p50", "p90", "confidence"))).alias("focus_forecast"))
    risk = FT.anomaly_risk(FT.period_split(FT.daily_minutes(ev, as_of, tz)), users)
    risk_doc = risk.select("user_id", F.struct(*[c for c in risk.columns if c != "user_id"]).alias("risk"))
    window = D.best_focus_window(D.hour_profile(heat))
    rules = (I.seed_insights(window, totals, users).select("user_id", "message")
             .unionByName(I.rule_insights(totals).select("user_id", "message"))
             .groupBy("user_id").agg(F.collect_list("message").alias("rule_messages")))
    latest = (responses.withColumn("rn", F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("response_id").desc())))
        .where(F.col("rn") == 1))
    llm = I.clean_insights(latest).select("user_id", F.col("insights").alias("llm_insights"), "source")
    doc = (users.join(today, "user_id", "left").join(streak, "user_id", "left").join(trend, "user_id", "left")
           .join(grid, "user_id", "left").join(totals_doc, "user_id", "left").join(top_doc, "user_id", "left")
           .join(drivers, "user_id", "left").join(shares, "user_id", "left").join(forecast, "user_id", "left")
           .join(risk_doc, "user_id", "left").join(rules, "user_id", "left").join(llm, "user_id", "left"))
    doc = (doc.withColumn("insights", F.coalesce("llm_insights", "rule_messages", F.array().cast("array<string>")))
           .withColumn("insight_source", F.coalesce("source", F.lit("rules")))
           .drop("llm_insights", "rule_messages", "source"))
    return doc.withColumn("document", F.to_json(F.struct(*[c for c in doc.columns if c != "user_id"])))
