"""Replays of past decisions: what would have been recommended just before each log.

Everything that a recommendation rests on is a sum over a stretch of the user's
timeline that ends at the log: minutes of the last hours, daily minutes of the
last weeks, rewards of the latest logs. Each such sum is the difference of two
running totals, so all logs are judged in one pass, and no task holds an
account's whole history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import local_time
from focuslens.operators.decisions import action_prior, with_score
from focuslens.operators.events import enrich
from focuslens.operators.regime import regime_from_daily
from focuslens.operators.timeline import time_bucket, with_totals

SUMS = ["n_events", "prod", "waste", "focus_sum", "focus_n"]


def _event_values(ev: DataFrame, tz: str) -> DataFrame:
    """What the sums add up, per event."""
    d = F.col("duration_minutes").cast("long")
    return enrich(ev, tz).select(
        "user_id", "start_time", "local_date", F.lit(1).cast("long").alias("n_events"),
        F.when(F.col("class") == "Productive", d).otherwise(F.lit(0)).alias("prod"),
        F.when(F.col("class") == "Waste", d).otherwise(F.lit(0)).alias("waste"),
        F.coalesce("focus_score", F.lit(0)).cast("long").alias("focus_sum"),
        F.col("focus_score").isNotNull().cast("long").alias("focus_n"))


def _totals_at(values: DataFrame, logs: DataFrame, spans: dict[str, timedelta]) -> DataFrame:
    """The user's totals at each log (``now``, events of that moment included) and
    before the moment that lies each of ``spans`` back."""
    moments = [F.struct(F.lit("now").alias("moment"), F.col("created_at").alias("at"), F.lit(2).alias("place"))]
    moments += [F.struct(F.lit(name).alias("moment"), (F.col("created_at") - F.lit(span)).alias("at"), F.lit(0).alias("place"))
                for name, span in spans.items()]
    asked = logs.select("user_id", "log_id", F.explode(F.array(*moments)).alias("m")).select("user_id", "log_id", "m.*")
    rows = (values.withColumn("at", F.col("start_time")).withColumn("place", F.lit(1)).drop("start_time", "local_date")
            .unionByName(asked, allowMissingColumns=True))
    totals = with_totals(rows, ["user_id"], ["at", "place"], SUMS, time_bucket("at")).where(F.col("log_id").isNotNull())
    state = F.struct(*[F.col(f"total_{c}").alias(c) for c in SUMS])
    return totals.groupBy("user_id", "log_id").agg(
        *[F.max(F.when(F.col("moment") == name, state)).alias(name) for name in ("now", *spans)])


def _regimes(values: DataFrame, logs: DataFrame, tz: str, days: int) -> DataFrame:
    """Regime label at each log, from the days of its lookback; the first and the last are cut at their moments."""
    ends = Window.partitionBy("user_id").orderBy("local_date")  # a user's observed days
    daily = values.groupBy("user_id", "local_date").agg(*[F.sum(c).alias(c) for c in SUMS])
    day_end = F.struct(*[F.sum(c).over(ends).alias(c) for c in SUMS])
    day_start = F.struct(*[(F.sum(c).over(ends) - F.col(c)).alias(c) for c in SUMS])
    daily = daily.select("user_id", "local_date", day_start.alias("day_start"), day_end.alias("day_end"))
    date = lambda moment: F.to_date(local_time(moment, tz))
    rows = (logs.withColumn("first", date(F.col("created_at") - F.lit(timedelta(days=days))))
            .withColumn("last", date(F.col("created_at")))
            .withColumn("local_date", F.explode(F.sequence("first", "last"))).join(daily, ["user_id", "local_date"]))
    high = F.when(F.col("local_date") == F.col("last"), F.col("now")).otherwise(F.col("day_end"))
    low = F.when(F.col("local_date") == F.col("first"), F.col("lookback")).otherwise(F.col("day_start"))
    rows = rows.withColumn("high", high).withColumn("low", low).select(
        "user_id", F.col("log_id").alias("j"), "local_date", *[(F.col(f"high.{c}") - F.col(f"low.{c}")).alias(c) for c in SUMS])
    return regime_from_daily(rows.where(F.col("n_events") > 0)).select(
        "user_id", F.col("j").alias("log_id"), F.col("regime_label").alias("regime"))


def _action_stats(logs: DataFrame, judged: DataFrame, users: DataFrame, window: int) -> DataFrame:
    """Each judged log's candidate actions, with the number and mean of their rewards among the ``window`` logs before it."""
    defaults = users.select("user_id", F.explode(F.array(*[F.lit(a) for a in C.DEFAULT_ACTIONS])).alias("action"),
                            F.lit(0).cast("long").alias("position"))
    known = defaults.unionByName(logs.select("user_id", "action", "position")).groupBy("user_id", "action").agg(
        F.min("position").alias("known_from"))
    asked = (judged.select("user_id", "log_id", "position").join(known, "user_id").where(F.col("known_from") < F.col("position"))
             .withColumn("back", F.explode(F.array(F.lit(1), F.lit(window + 1))))
             .select("user_id", "action", "log_id", "back", (F.col("position") - F.col("back")).alias("at"), F.lit(2).alias("place")))
    # Decimals keep differences of long sums exact.
    reward = F.col("reward").try_cast("decimal(38,18)")
    rows = logs.select("user_id", "action", F.col("position").alias("at"), F.lit(1).alias("place"),
                       F.col("reward").isNotNull().cast("long").alias("n"), reward.alias("sum")).unionByName(
        asked, allowMissingColumns=True)
    totals = with_totals(rows, ["user_id", "action"], ["at", "place"], ["n", "sum"], F.floor(F.col("at") / 4096))
    part = lambda c: F.sum(F.when(F.col("back") == 1, F.col(c)).otherwise(-F.col(c)))
    return (totals.where(F.col("log_id").isNotNull()).groupBy("user_id", "log_id", "action")
            .agg(part("total_n").alias("n"), part("total_sum").alias("sum"))
            .withColumn("mean", F.when(F.col("n") > 0, F.col("sum").cast("double") / F.col("n"))).drop("sum"))


def judged_logs(logs: DataFrame, ev: DataFrame, users: DataFrame, tz: str = C.DEFAULT_TZ, window: int = C.RECENT_LOGS,
                days: int = C.REGIME_LOOKBACK_DAYS, hours: int = C.RECENT_CONTEXT_HOURS) -> DataFrame:
    """(user_id, log_id, action, reward, recommended, followed) for every log with a reward.

    ``recommended`` holds the two actions that would have been recommended just
    before the log, from the user's earlier logs and the events up to then.
    """
    logs = logs.select("user_id", "log_id", "created_at", "action", "reward").join(users, "user_id", "left_semi")
    logs = with_totals(logs.withColumn("one", F.lit(1)), ["user_id"], ["created_at", "log_id"], ["one"],
                       time_bucket("created_at")).withColumnRenamed("total_one", "position").drop("one")
    judged = logs.where(F.col("reward").isNotNull())
    values = _event_values(ev, tz)
    at = judged.select("user_id", "log_id", "created_at").join(
        _totals_at(values, judged, {"recent": timedelta(hours=hours), "lookback": timedelta(days=days)}), ["user_id", "log_id"])
    context = at.join(_regimes(values, at, tz, days), ["user_id", "log_id"], "left").select(
        "user_id", "log_id", F.hour(local_time(F.col("created_at"), tz)).alias("hour"),
        (F.col("now.prod") - F.col("recent.prod")).alias("productive_minutes"),
        (F.col("now.waste") - F.col("recent.waste")).alias("waste_minutes"),
        F.coalesce("regime", F.lit("insufficient_data")).alias("regime"))
    stats = _action_stats(logs, judged, users, window)
    keys = ["user_id", "log_id"]
    scored = with_score(action_prior(stats, context, keys).join(stats, [*keys, "action"]).join(
        judged.select(*keys, F.least(F.col("position") - 1, F.lit(window)).alias("n_logs")), keys))
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "action")
    top = (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= C.RECOMMENDATIONS)
           .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", "action"))).alias("top"))
           .select(*keys, F.col("top.action").alias("recommended")))
    return judged.select(*keys, "action", "reward").join(top, keys).withColumn(
        "followed", F.array_contains("recommended", F.col("action")))


def followed_rewards(judged: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: judged logs, those that followed a recommendation, and the mean reward of these and of the others."""
    mean = lambda followed: F.avg(F.when(F.col("followed") == followed, F.col("reward")))
    per_user = judged.groupBy("user_id").agg(F.count("*").alias("judged"), F.count_if("followed").alias("followed"),
                                             mean(True).alias("followed_reward"), mean(False).alias("other_reward"))
    none = F.lit(0).cast("long")
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("judged", none).alias("judged"), F.coalesce("followed", none).alias("followed"),
        "followed_reward", "other_reward")
