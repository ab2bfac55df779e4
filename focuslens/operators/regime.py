"""Behaviour regime (normal, exam, burnout) from daily productive and waste
minutes, for one reporting instant or a daily series of them.

A daily series is computed in one pass: every event is pre-aggregated per
(user, local date, slot), where the slot says which reporting instants can
see it, and only those small partial rows are fanned out to the instants
whose lookback contains them.  No event is read more than once, and no
per-user group ever holds raw events.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import minutes_between, round_half_up, ts_lit
from focuslens.operators.events import enrich
from focuslens.sources.tables import between

REGIME_COLUMNS = ["user_id", "regime_label", "regime_score", "event_count", "days_observed",
                  "baseline_productive_mean", "recent_productive_mean", "baseline_waste_mean",
                  "recent_waste_mean", "avg_focus", "change_score"]


def _daily_by_instant(ev: DataFrame, first_as_of: datetime, n_instants: int, tz: str, days: int) -> DataFrame:
    """Per (user, instant j, local date): event count, class minutes, focus totals."""
    last_as_of = first_as_of + timedelta(days=n_instants - 1)
    e = enrich(between(ev, first_as_of - timedelta(days=days), last_as_of), tz)
    off = minutes_between(ts_lit(first_as_of), F.col("start_time")) / F.lit(1440.0)
    d = F.col("duration_minutes")
    partial = (e.withColumn("lo", F.greatest(F.lit(0), F.ceil(off).cast("int")))
               .withColumn("hi", F.least(F.lit(n_instants - 1), (F.floor(off) + days).cast("int")))
               .groupBy("user_id", "local_date", "lo", "hi")
               .agg(F.count("*").alias("n_events"),
                    F.sum(F.when(F.col("class") == "Productive", d).otherwise(F.lit(0))).alias("prod"),
                    F.sum(F.when(F.col("class") == "Waste", d).otherwise(F.lit(0))).alias("waste"),
                    F.sum("focus_score").alias("focus_sum"), F.count("focus_score").alias("focus_n")))
    fanned = partial.where(F.col("lo") <= F.col("hi")).withColumn("j", F.explode(F.sequence("lo", "hi")))
    return fanned.groupBy("user_id", "j", "local_date").agg(
        F.sum("n_events").alias("n_events"), F.sum("prod").alias("prod"), F.sum("waste").alias("waste"),
        F.sum("focus_sum").alias("focus_sum"), F.sum("focus_n").alias("focus_n"))


def regime_from_daily(daily: DataFrame, min_events: int = 8, min_days: int = 8) -> DataFrame:
    """Regime of each (user_id, j) from one row per observed local date."""
    w = Window.partitionBy("user_id", "j")
    s = (daily.withColumn("rank", F.row_number().over(w.orderBy("local_date")))
         .withColumn("n", F.count("*").over(w)))
    base = F.col("rank") <= F.greatest(F.lit(7), F.floor(F.col("n") / 2))
    recent = F.col("rank") > F.col("n") - 7
    g = s.groupBy("user_id", "j").agg(
        F.sum("n_events").alias("event_count"), F.max("n").alias("days"),
        F.avg(F.when(base, F.col("prod"))).alias("mb"), F.avg(F.when(recent, F.col("prod"))).alias("mr"),
        F.avg(F.when(base, F.col("waste"))).alias("wb"), F.avg(F.when(recent, F.col("waste"))).alias("wr"),
        F.stddev_pop(F.when(base, F.col("prod"))).alias("sd"),
        F.sum("focus_sum").alias("fs"), F.sum("focus_n").alias("fn"))
    sigma = F.when(F.col("sd") > 1e-6, F.col("sd")).otherwise(F.lit(1.0))
    g = (g.withColumn("sigma", sigma)
         .withColumn("change", F.col("mr") - F.col("mb"))
         .withColumn("focus", F.when(F.col("fn") > 0, F.col("fs") / F.col("fn")).otherwise(F.lit(0.0))))
    burnout = (F.col("change") < -0.6 * F.col("sigma")) & (F.col("wr") - F.col("wb") > 15)
    exam = (F.col("change") > 0.6 * F.col("sigma")) & (F.col("focus") >= 7)
    strong = round_half_up(F.least(F.lit(0.95), 0.55 + F.abs(F.col("change")) / F.greatest(F.lit(30.0), F.col("sigma"))), 3)
    few_events = F.col("event_count") < min_events
    few_days = F.col("days") < min_days
    nul = F.lit(None).cast("double")
    ok = ~few_events & ~few_days
    return g.select(
        "user_id", "j",
        F.when(few_events | few_days, "insufficient_data").when(burnout, "burnout").when(exam, "exam")
        .otherwise("normal").alias("regime_label"),
        F.when(few_events | few_days, F.lit(0.0)).when(burnout | exam, strong).otherwise(F.lit(0.5))
        .alias("regime_score"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.when(few_events, F.lit(None)).otherwise(F.col("days")).cast("int").alias("days_observed"),
        F.when(ok, round_half_up(F.col("mb"), 2)).otherwise(nul).alias("baseline_productive_mean"),
        F.when(ok, round_half_up(F.col("mr"), 2)).otherwise(nul).alias("recent_productive_mean"),
        F.when(ok, round_half_up(F.col("wb"), 2)).otherwise(nul).alias("baseline_waste_mean"),
        F.when(ok, round_half_up(F.col("wr"), 2)).otherwise(nul).alias("recent_waste_mean"),
        F.when(ok, round_half_up(F.col("focus"), 2)).otherwise(nul).alias("avg_focus"),
        F.when(ok, round_half_up(1.0 / (1.0 + F.exp(-F.col("change") / F.col("sigma"))), 3))
        .otherwise(nul).alias("change_score"))


def _fill_users(regimes: DataFrame, users: DataFrame, n_instants: int) -> DataFrame:
    grid = users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n_instants - 1))).alias("j"))
    j = grid.join(regimes, ["user_id", "j"], "left")
    missing = F.col("regime_label").isNull()
    return j.select(
        "user_id", "j",
        F.when(missing, F.lit("insufficient_data")).otherwise(F.col("regime_label")).alias("regime_label"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("regime_score")).alias("regime_score"),
        F.when(missing, F.lit(0)).otherwise(F.col("event_count")).cast("bigint").alias("event_count"),
        *REGIME_COLUMNS[4:])


def regime_series(ev: DataFrame, users: DataFrame, first_as_of: datetime, n_instants: int,
                  tz: str = C.DEFAULT_TZ, days: int = C.REGIME_LOOKBACK_DAYS, min_events: int = 8,
                  min_days: int = 8) -> DataFrame:
    """Regime of every user at ``first_as_of + j days`` for j < n_instants,
    with column ``j``."""
    daily = _daily_by_instant(ev, first_as_of, n_instants, tz, days)
    return _fill_users(regime_from_daily(daily, min_events, min_days), users, n_instants)


def detect_regime(ev: DataFrame, users: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                  days: int = C.REGIME_LOOKBACK_DAYS) -> DataFrame:
    """Regime of every user at ``as_of`` over the lookback of ``days`` days."""
    return regime_series(ev, users, as_of, 1, tz, days).select(*REGIME_COLUMNS)


def backfill_daily_regimes(ev: DataFrame, users: DataFrame, first_as_of: datetime, last_as_of: datetime,
                           tz: str = C.DEFAULT_TZ, days: int = C.REGIME_LOOKBACK_DAYS) -> DataFrame:
    """Regime as it would have been at the same time on each day from
    ``first_as_of`` to ``last_as_of``; ``as_of_date`` is the UTC date of the
    instant."""
    n = (last_as_of.date() - first_as_of.date()).days + 1
    out = regime_series(ev, users, first_as_of, n, tz, days)
    return out.select(*REGIME_COLUMNS, F.date_add(F.lit(first_as_of.date()), F.col("j")).alias("as_of_date"))


def regime_details(regimes: DataFrame) -> DataFrame:
    """Add ``details`` JSON: the event count, the day count, or the full
    statistics, by how far the detection got."""
    full = F.to_json(F.struct("baseline_productive_mean", "recent_productive_mean", "baseline_waste_mean",
                              "recent_waste_mean", "change_score", "avg_focus", "days_observed"))
    return regimes.withColumn(
        "details",
        F.when(F.col("days_observed").isNull(), F.to_json(F.struct("event_count")))
        .when(F.col("regime_label") == "insufficient_data", F.to_json(F.struct(F.col("days_observed").alias("days"))))
        .otherwise(full))
