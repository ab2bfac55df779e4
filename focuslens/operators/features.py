"""Feature frame, daily minutes, period splits, quantile forecast, anomaly risk.

The feature frame needs each event's predecessor in the user's timeline; it
uses the bucketed neighbour helper so a very active account is spread over
many tasks.  Everything else is a grouped aggregate whose partial stage runs
before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions import classify as K
from focuslens.functions.core import local_of, minutes_between, round_half_up
from focuslens.operators.events import enrich
from focuslens.operators.timeline import drop_bucket, time_bucket, with_previous
from focuslens.sources.tables import lookback

FEATURE_COLUMNS = ["start_time", "event_type", "duration_minutes", "focus_score", "hour", "weekday",
                   "is_productive", "is_waste", "break_minutes", "app_switch"]


def feature_frame(ev: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                  days: int = C.FEATURE_LOOKBACK_DAYS, bucket_minutes: int = 60) -> DataFrame:
    """One row per lookback event with local hour/weekday, activity flags,
    start-to-start gap from the previous event and a type-switch flag (both
    0 on the user's first lookback row)."""
    e = enrich(lookback(ev, as_of, days=days), tz)
    e = (e.withColumn("is_productive", K.productive_flag(F.col("event_type"), F.col("meta.classification")))
         .withColumn("is_waste", K.waste_flag(F.col("event_type"), F.col("meta.classification"))))
    e = with_previous(e, ["user_id"], ["start_time", "event_id"], ["start_time", "event_type"],
                      time_bucket("start_time", bucket_minutes))
    return drop_bucket(e).select(
        "event_id", "user_id", "start_time", "event_type", "duration_minutes", "focus_score", "hour", "weekday",
        "is_productive", "is_waste",
        F.when(F.col("prev").isNull(), F.lit(0.0))
        .otherwise(minutes_between(F.col("prev.start_time"), F.col("start_time"))).alias("break_minutes"),
        F.when(F.col("prev").isNull(), F.lit(0))
        .when(F.col("prev.event_type") != F.col("event_type"), F.lit(1)).otherwise(F.lit(0)).alias("app_switch"))


def feature_store_summary(features: DataFrame, users: DataFrame, days: int = C.FEATURE_LOOKBACK_DAYS) -> DataFrame:
    counts = features.groupBy("user_id").agg(F.count("*").alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return users.join(counts, "user_id", "left").select(
        "user_id", F.lit(days).cast("int").alias("lookback_days"), n.alias("row_count"),
        F.when(n > 0, F.array(*[F.lit(c) for c in FEATURE_COLUMNS]))
        .otherwise(F.array().cast("array<string>")).alias("columns"))


def horizon_steps(users: DataFrame, as_of: datetime, tz: str, hours: int = C.HORIZON_HOURS) -> DataFrame:
    """Per user, steps 1…hours ahead of local now, keeping minutes and seconds."""
    local_now = local_of(as_of, tz)
    base = F.expr(f"timestamp_ntz'{local_now.strftime('%Y-%m-%d %H:%M:%S.%f')}'")
    steps = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step"))
    ts_local = F.timestamp_add("HOUR", F.col("step"), base)
    return steps.select("user_id", F.col("step").cast("int"), ts_local.alias("ts_local"),
                        F.hour(ts_local).alias("hour"))


def horizon_lookup(features: DataFrame, users: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                   hours: int = C.HORIZON_HOURS) -> DataFrame:
    stats = (features.where(F.col("focus_score").isNotNull()).groupBy("user_id", "hour")
             .agg(F.count("*").alias("support"), F.avg("focus_score").alias("mean_focus")))
    return (horizon_steps(users, as_of, tz, hours).join(stats, ["user_id", "hour"], "left")
            .select("user_id", "step", "ts_local", "hour",
                    F.coalesce("support", F.lit(0)).cast("bigint").alias("support"), "mean_focus"))


def _quantile_forecast(features: DataFrame, as_of: datetime, tz: str, hours: int, exact: bool,
                       accuracy: int) -> DataFrame:
    scores = features.where(F.col("focus_score").isNotNull()).select(
        "user_id", "hour", F.col("focus_score").cast("double").alias("x"))
    probs = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))

    def q():
        return F.percentile("x", probs) if exact else F.percentile_approx("x", probs, accuracy)

    per_hour = scores.groupBy("user_id", "hour").agg(F.count("*").alias("n"), q().alias("qh"))
    overall = scores.groupBy("user_id").agg(q().alias("qa"))
    steps = horizon_steps(overall.select("user_id"), as_of, tz, hours)
    j = (steps.join(overall, "user_id").join(per_hour, ["user_id", "hour"], "left")
         .withColumn("support", F.coalesce("n", F.lit(0)))
         .withColumn("qs", F.when(F.col("support") >= 5, F.col("qh")).otherwise(F.col("qa"))))
    r = (lambda c: round_half_up(c, 2)) if exact else (lambda c: c)
    return j.select("user_id", "step", "ts_local", "hour",
                    r(F.col("qs")[0]).alias("p10"), r(F.col("qs")[1]).alias("p50"), r(F.col("qs")[2]).alias("p90"),
                    F.col("support").cast("int").alias("support"),
                    round_half_up(F.least(F.lit(0.95), F.lit(0.45) + F.col("support") / 20.0), 2).alias("confidence"))


def quantile_forecast(features: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                      hours: int = C.HORIZON_HOURS) -> DataFrame:
    """P10/P50/P90 of focus per coming local hour, falling back to the user's
    overall quantiles when that hour has fewer than 5 scores.  The exact
    percentile keeps a value→count map per group, so its partial aggregate is
    as small as the number of distinct scores."""
    return _quantile_forecast(features, as_of, tz, hours, True, 0)


def approx_quantile_forecast(features: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                             hours: int = C.HORIZON_HOURS, accuracy: int = 10000) -> DataFrame:
    """Same rows with percentile_approx (rank error ≤ 1/accuracy of n)."""
    return _quantile_forecast(features, as_of, tz, hours, False, accuracy)


def daily_minutes(ev: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                  days: int = C.FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Per observed local day: flag-rule and class-rule minutes and focus totals."""
    e = enrich(lookback(ev, as_of, days=days), tz)
    d = F.col("duration_minutes")
    when0 = lambda cond: F.sum(F.when(cond, d).otherwise(F.lit(0))).cast("bigint")
    cls = F.col("meta.classification")
    return e.groupBy("user_id", "local_date").agg(
        when0(K.productive_flag(F.col("event_type"), cls)).alias("flag_productive_minutes"),
        when0(K.waste_flag(F.col("event_type"), cls)).alias("flag_waste_minutes"),
        when0(F.col("class") == "Productive").alias("class_productive_minutes"),
        when0(F.col("class") == "Waste").alias("class_waste_minutes"),
        F.coalesce(F.sum("focus_score"), F.lit(0)).cast("bigint").alias("focus_sum"),
        F.count("focus_score").cast("bigint").alias("focus_count"))


def period_split(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Recent week and the two baseline styles over observed days.

    The window spans one user's observed days, bounded by the calendar.
    """
    keys = keys or ["user_id"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("local_date"))
    n = F.count("*").over(Window.partitionBy(*keys))
    s = daily.withColumn("_rank", rank).withColumn("n_days", n.cast("int"))
    recent = F.col("_rank") > F.col("n_days") - 7
    return (s.withColumn("is_recent", recent)
            .withColumn("in_risk_baseline", ~recent & (F.col("_rank") > F.col("n_days") - 28))
            .withColumn("in_regime_baseline",
                        F.col("_rank") <= F.greatest(F.lit(7), F.floor(F.col("n_days") / 2)))
            .drop("_rank"))


def anomaly_risk(split: DataFrame, users: DataFrame, min_days: int = 8) -> DataFrame:
    """Recent vs baseline productive z-score and waste growth → risk level."""
    rec, base = F.col("is_recent"), F.col("in_risk_baseline")
    p, w = F.col("flag_productive_minutes"), F.col("flag_waste_minutes")
    g = split.groupBy("user_id").agg(
        F.max("n_days").alias("n"),
        F.avg(F.when(rec, p)).alias("rp"), F.avg(F.when(base, p)).alias("bp"),
        F.stddev_pop(F.when(base, p)).alias("sd"),
        F.avg(F.when(rec, w)).alias("rw"), F.avg(F.when(base, w)).alias("bw"))
    z = F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("rp") - F.col("bp")) / F.col("sd"))
    delta = F.when(F.col("bw") > 0, 100.0 * (F.col("rw") - F.col("bw")) / F.col("bw")).otherwise(F.lit(0.0))
    g = g.withColumn("z", z).withColumn("delta", delta)
    level = (F.when((F.col("z") <= -1.5) | (F.col("delta") >= 35), "high")
             .when((F.col("z") <= -0.75) | (F.col("delta") >= 20), "medium").otherwise("normal"))
    ok = F.coalesce(F.col("n"), F.lit(0)) >= min_days
    j = users.join(g, "user_id", "left")
    nul = F.lit(None).cast("double")
    return j.select(
        "user_id",
        F.when(ok, "ok").otherwise("insufficient_data").alias("status"),
        F.when(ok, level).alias("risk_level"),
        F.when(ok, round_half_up(F.col("z"), 2)).otherwise(nul).alias("productive_z"),
        F.when(ok, round_half_up(F.col("delta"), 2)).otherwise(nul).alias("waste_delta_pct"),
        F.when(ok, round_half_up(F.col("rp"), 1)).otherwise(nul).alias("recent_productive_mean"),
        F.when(ok, round_half_up(F.col("bp"), 1)).otherwise(nul).alias("baseline_productive_mean"))


def recent_focus_mean(ev: DataFrame, users: DataFrame, as_of: datetime, days: int = C.FORECAST_LOOKBACK_DAYS,
                      n: int = C.RECENT_FOCUS_SCORES, default: float = C.DEFAULT_RECENT_FOCUS) -> DataFrame:
    """Mean of each user's latest ``n`` focus scores in the lookback.

    ``row_number <= n`` is planned as a group limit that also runs before
    the shuffle, so no task ever holds more than n rows of one user."""
    scored = lookback(ev, as_of, days=days).where(F.col("focus_score").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.col("start_time").desc(), F.col("event_id").desc())
    last = scored.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    agg = last.groupBy("user_id").agg(F.avg("focus_score").alias("m"), F.count("*").alias("c"))
    return users.join(agg, "user_id", "left").select(
        "user_id", F.coalesce("m", F.lit(default)).alias("recent_focus"),
        F.coalesce("c", F.lit(0)).cast("int").alias("n_scores"))
