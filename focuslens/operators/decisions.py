"""Action recommendation (a UCB1-style bandit) and uplift estimates.

The bandit statistics come from each user's newest logs; the ranking
windows carry a ``rank <= k`` filter that Spark applies per partition
before the shuffle as well as after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import local_of, round_half_up
from focuslens.operators.events import enrich
from focuslens.sources.tables import lookback


def action_space(users: DataFrame, logs: DataFrame, defaults=C.DEFAULT_ACTIONS) -> DataFrame:
    """Default actions plus every action each user ever logged (exact strings)."""
    base = users.select("user_id", F.explode(F.array(*[F.lit(a) for a in defaults])).alias("action"))
    logged = logs.select("user_id", "action").where(F.col("action").isNotNull()).join(users, "user_id", "left_semi")
    return base.unionByName(logged).distinct()


def recent_context(ev: DataFrame, users: DataFrame, regimes: DataFrame, as_of: datetime,
                   tz: str = C.DEFAULT_TZ, hours: int = C.RECENT_CONTEXT_HOURS) -> DataFrame:
    """Local hour, last hours' minutes per class, mean focus and regime label."""
    r = enrich(lookback(ev, as_of, hours=hours), tz)
    s = lambda c: F.sum(F.when(F.col("class") == c, F.col("duration_minutes")).otherwise(F.lit(0)))
    agg = r.groupBy("user_id").agg(s("Productive").alias("p"), s("Waste").alias("w"), s("Neutral").alias("n"),
                                   F.avg("focus_score").alias("f"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (users.join(agg, "user_id", "left").join(regimes.select("user_id", "regime_label"), "user_id", "left")
            .select("user_id", F.lit(local_of(as_of, tz).hour).cast("int").alias("hour"),
                    z("p").alias("productive_minutes"), z("w").alias("waste_minutes"),
                    z("n").alias("neutral_minutes"), round_half_up("f", 2).alias("avg_focus"),
                    F.coalesce("regime_label", F.lit("insufficient_data")).alias("regime")))


def action_prior(actions: DataFrame, context: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Context prior of each candidate action; ``keys`` (by default user_id) name a context."""
    keys = keys or ["user_id"]
    j = actions.join(context, keys)
    a, p, w, h, reg = (F.col("action"), F.col("productive_minutes"), F.col("waste_minutes"), F.col("hour"),
                       F.col("regime"))
    deep = (F.when((h >= 8) & (h <= 13), F.lit(0.5)).otherwise(F.lit(0.35))
            + F.when(reg == "exam", F.lit(0.10)).otherwise(F.lit(0.0))
            - F.when(w > p, F.lit(0.08)).otherwise(F.lit(0.0)))
    prior = (F.when(a == "block_social_app", F.when(w >= 20, F.lit(0.6)).otherwise(F.lit(0.2)))
             .when(a == "short_break", F.when((reg == "burnout") | (p >= 90), F.lit(0.55)).otherwise(F.lit(0.25)))
             .when(a == "start_deep_work", F.least(F.lit(0.9), F.greatest(F.lit(0.1), deep)))
             .otherwise(F.lit(0.25)))
    return j.select(*keys, "action", prior.alias("prior"))


def ranked_logs(logs: DataFrame, recent: int = C.RECENT_LOGS, rewarded: int = C.REWARDED_LOGS) -> DataFrame:
    """Each user's newest logs and newest rewarded logs with their ranks,
    action and reward.

    Each ranking has its own ``rank <= k`` filter so it is planned as a
    group limit; the two bounded results are then joined by log id.
    """
    order = [F.col("created_at").desc(), F.col("log_id").desc()]
    w = Window.partitionBy("user_id").orderBy(*order)
    cols = ["user_id", "log_id", "created_at", "action", "reward"]
    all_ = (logs.select(*cols).withColumn("rank_all", F.row_number().over(w))
            .where(F.col("rank_all") <= recent).drop("created_at"))
    rew = (logs.where(F.col("reward").isNotNull()).select(*cols)
           .withColumn("rank_rewarded", F.row_number().over(w)).where(F.col("rank_rewarded") <= rewarded)
           .drop("created_at"))
    j = all_.alias("a").join(rew.alias("r"), ["user_id", "log_id"], "full")
    return j.select("user_id", "log_id", F.coalesce("a.action", "r.action").alias("action"),
                    F.coalesce("a.reward", "r.reward").alias("reward"),
                    F.col("rank_all").cast("int").alias("rank_all"),
                    F.col("rank_rewarded").cast("int").alias("rank_rewarded"))


def latest_interventions(logs: DataFrame, recent: int = C.RECENT_LOGS, rewarded: int = C.REWARDED_LOGS) -> DataFrame:
    """Rank of each log among the user's newest logs and newest rewarded logs."""
    return ranked_logs(logs, recent, rewarded).select("user_id", "log_id", "rank_all", "rank_rewarded")


def with_score(actions: DataFrame, exploration: float = 0.35) -> DataFrame:
    """Score actions by prior + mean reward + exploration bonus. ``n`` rewards of
    an action with mean ``mean`` stand among a user's ``n_logs`` recent logs."""
    return (actions.withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("n_logs", F.coalesce("n_logs", F.lit(0)))
            .withColumn("mean_reward", F.coalesce("mean", F.lit(0.0)))
            .withColumn("bonus", F.sqrt(2.0 * F.log(F.col("n_logs") + 1.0) / (F.col("n") + 1.0)))
            .withColumn("raw", F.col("prior") + F.col("mean_reward") + exploration * F.col("bonus"))
            .withColumn("score", round_half_up("raw", 4)))


def recommend_actions(actions: DataFrame, priors: DataFrame, ranks: DataFrame, users: DataFrame,
                      k: int = C.RECOMMENDATIONS, exploration: float = 0.35) -> DataFrame:
    """Rank actions by prior + mean reward + exploration bonus; keep k.
    ``ranks`` is ``ranked_logs`` (ranks with action and reward)."""
    window = ranks.where(F.col("rank_all").isNotNull())
    big_n = window.groupBy("user_id").agg(F.count("*").alias("n_logs"))
    stats = (window.where(F.col("reward").isNotNull()).groupBy("user_id", "action")
             .agg(F.count("*").alias("n"), F.avg("reward").alias("mean")))
    j = with_score(actions.join(users, "user_id", "left_semi").join(priors, ["user_id", "action"], "left")
                   .join(stats, ["user_id", "action"], "left").join(big_n, "user_id", "left"), exploration)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("action"))
    top = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    why = F.format_string("prior %.2f + mean reward %.2f + exploration bonus %.2f",
                          round_half_up("prior", 2), round_half_up("mean_reward", 2), round_half_up("bonus", 2))
    return top.select(
        "user_id", F.col("rank").cast("int"), "action", "score",
        round_half_up(F.least(F.lit(35.0), F.greatest(F.lit(0.0), 12.0 * F.col("raw"))), 2).alias("predicted_uplift_pct"),
        F.col("n").cast("bigint").alias("sample_size"), "prior", "mean_reward", "bonus", why.alias("why"))


def estimate_uplift(actions: DataFrame, ranks: DataFrame, users: DataFrame, min_rows: int = 8) -> DataFrame:
    """Difference of each action's mean reward from the overall mean over the
    newest rewarded logs (``ranks`` is ``ranked_logs``).  A difference of
    means, not a causal effect."""
    r = ranks.where(F.col("rank_rewarded").isNotNull())
    overall = r.groupBy("user_id").agg(F.count("*").alias("R"), F.avg("reward").alias("baseline"))
    per = r.groupBy("user_id", "action").agg(F.count("*").alias("t"), F.avg("reward").alias("m"))
    enough = overall.where(F.col("R") >= min_rows)
    ok = (actions.join(enough, "user_id").join(per, ["user_id", "action"], "left")
          .withColumn("t", F.coalesce("t", F.lit(0)))
          .withColumn("uplift_pct", F.when(F.col("t") == 0, F.lit(0.0))
                      .otherwise(round_half_up(100.0 * (F.col("m") - F.col("baseline")), 2)))
          .withColumn("confidence", F.when(F.col("t") == 0, F.lit(0.0))
                      .otherwise(round_half_up(F.least(F.lit(0.92), 0.35 + F.col("t") / 60.0), 2))))
    w = Window.partitionBy("user_id").orderBy(F.col("uplift_pct").desc(), F.col("action"))
    ok = ok.select("user_id", F.lit("ok").alias("status"), F.row_number().over(w).cast("int").alias("rank"),
                   "action", "uplift_pct", "confidence", F.col("t").cast("bigint").alias("treated_count"),
                   round_half_up("baseline", 4).alias("baseline_reward"))
    short = (users.join(enough, "user_id", "left_anti")
             .select("user_id", F.lit("insufficient_data").alias("status"), F.lit(None).cast("int").alias("rank"),
                     F.lit(None).cast("string").alias("action"), F.lit(None).cast("double").alias("uplift_pct"),
                     F.lit(None).cast("double").alias("confidence"),
                     F.lit(None).cast("bigint").alias("treated_count"),
                     F.lit(None).cast("double").alias("baseline_reward")))
    return ok.join(users, "user_id", "left_semi").unionByName(short)
