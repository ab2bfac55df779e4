"""Backtest of the focus forecasts against the scores that users then gave.

Forecasts are made once a day for all hours of the next local date. Events are
first summed per user and ``slot``, the stretch between two such moments, so a
forecast rests on a range of slots. What is then joined and kept per user is
bounded by the calendar, not by the number of events.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import minutes_between, round_half_up, ts_lit
from focuslens.operators.events import enrich, with_class_minutes
from focuslens.operators.forecast import blended_focus, predicted, regression_sums, solve_ridge
from focuslens.operators.timeline import time_bucket, with_totals
from focuslens.session import checkpointed

EPOCH = datetime(1970, 1, 1)


def _in_slots(ev: DataFrame, tz: str, made_at: timedelta) -> DataFrame:
    """Events with their local ``day`` (days since 1970) and ``slot``. The forecasts
    for day d are made at ``made_at`` UTC on the day before. An event between those
    for d - 1 and d has the slot 2d - 1, and one at the very moment of d the slot 2d."""
    passed = minutes_between(ts_lit(EPOCH - timedelta(days=1) + made_at), F.col("start_time")) / F.lit(1440.0)
    return with_class_minutes(enrich(ev, tz)).select(
        "event_id", "user_id", "start_time", "local_time", "hour", "focus_score", "waste_minutes",
        F.unix_date("local_date").alias("day"), (F.ceil(passed) + F.floor(passed)).cast("int").alias("slot"))


def _seen(days: int) -> F.Column:
    """Whether a slot lies in the ``days`` before the forecasts for ``day``."""
    return F.col("slot").between(2 * (F.col("day") - days), 2 * F.col("day"))


def _quantiles(scored: DataFrame, hours: DataFrame, days: DataFrame) -> DataFrame:
    """P10, P50 and P90 per (user_id, day, hour), of all hours where that one has few scores."""
    quantiles = lambda: F.percentile("focus_score", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), F.col("n"))
    counts = scored.groupBy("user_id", "hour", "slot", "focus_score").agg(F.count("*").alias("n"))
    of_hour = (hours.join(counts, ["user_id", "hour"]).where(_seen(C.FEATURE_LOOKBACK_DAYS))
               .groupBy("user_id", "day", "hour").agg(F.sum("n").alias("support"), quantiles().alias("of_hour")))
    counts = counts.groupBy("user_id", "slot", "focus_score").agg(F.sum("n").alias("n"))
    of_all = (days.join(counts, "user_id").where(_seen(C.FEATURE_LOOKBACK_DAYS))
              .groupBy("user_id", "day").agg(quantiles().alias("of_all")))
    best = F.when(F.col("support") >= 5, F.col("of_hour")).otherwise(F.col("of_all"))
    return hours.join(of_all, ["user_id", "day"]).join(of_hour, ["user_id", "day", "hour"], "left").select(
        "user_id", "day", "hour", *[round_half_up(best[i], 2).alias(p) for i, p in enumerate(("p10", "p50", "p90"))])


def _recent_focus(events: DataFrame, scored: DataFrame, days: DataFrame) -> DataFrame:
    """Mean of the latest scores per (user_id, day) with any event in the lookback."""
    numbered = with_totals(scored.withColumn("one", F.lit(1)), ["user_id"], ["start_time", "event_id"], ["one", "focus_score"],
                           time_bucket("start_time")).select("user_id", "slot", F.struct(
                               F.col("total_one").alias("place"), F.col("total_focus_score").alias("sum")).alias("upto"))
    slots = events.select("user_id", "slot").distinct().join(
        numbered.groupBy("user_id", "slot").agg(F.max("upto").alias("upto")), ["user_id", "slot"], "left")
    start = 2 * (F.col("day") - C.FORECAST_LOOKBACK_DAYS)
    ends = (days.join(slots, "user_id").where(F.col("slot") <= 2 * F.col("day")).groupBy("user_id", "day")
            .agg(F.max("upto").alias("last"), F.max(F.when(F.col("slot") < start, F.col("upto.place"))).alias("before"),
                 F.count_if(F.col("slot") >= start).alias("seen")).where("seen > 0"))
    place = F.greatest(F.coalesce("before", F.lit(0)), F.col("last.place") - C.RECENT_FOCUS_SCORES, F.lit(0))
    firsts = numbered.select("user_id", F.col("upto.place").alias("place"), F.col("upto.sum").alias("sum"))
    ends = ends.withColumn("place", place).join(firsts, ["user_id", "place"], "left")
    mean = (F.col("last.sum") - F.coalesce("sum", F.lit(0))) / F.nullif(F.col("last.place") - F.col("place"), F.lit(0))
    return ends.select("user_id", "day", F.coalesce(mean, F.lit(C.DEFAULT_RECENT_FOCUS)).alias("recent"))


def _blended(events: DataFrame, scored: DataFrame, hours: DataFrame, days: DataFrame) -> DataFrame:
    """The blended forecast per (user_id, day, hour)."""
    sums = events.groupBy("user_id", "hour", "slot").agg(
        F.sum("focus_score").alias("focus"), F.count("focus_score").alias("scores"),
        F.sum("waste_minutes").alias("waste"), F.count("*").alias("n"))
    of_hour = (hours.join(sums, ["user_id", "hour"]).where(_seen(C.FORECAST_LOOKBACK_DAYS)).groupBy("user_id", "day", "hour")
               .agg((F.sum("focus") / F.nullif(F.sum("scores"), F.lit(0))).alias("focus"),
                    (F.sum("waste") / F.sum("n")).alias("waste")))
    rows = hours.join(_recent_focus(events, scored, days), ["user_id", "day"]).join(of_hour, ["user_id", "day", "hour"], "left")
    return rows.select("user_id", "day", "hour", blended_focus(
        F.coalesce("focus", "recent"), F.col("recent"), F.coalesce("waste", F.lit(0.0))).alias("blended"))


def _fitted(sums: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """Regression coefficients of one user for each day with enough scores before it."""
    found = []
    if len(sums):
        slots, counts, stats = sums["slot"].to_numpy(), sums["n_obs"].to_numpy(), np.stack(sums["stats"])
        for user, day in zip(days["user_id"], days["day"]):
            seen = (slots >= 2 * (day - C.SEASONAL_LOOKBACK_DAYS)) & (slots <= 2 * day)
            if counts[seen].sum() >= C.SEASONAL_MIN_SCORES:
                found.append((user, day, solve_ridge(stats[seen].sum(axis=0)).tolist()))
    return pd.DataFrame(found, columns=["user_id", "day", "coef"])


def _seasonal(scored: DataFrame, hours: DataFrame, days: DataFrame) -> DataFrame:
    """The seasonal forecast per (user_id, day, hour)."""
    first = scored.agg(F.min("day")).first()[0] or 0
    basis = (EPOCH + timedelta(days=first), float(C.SEASONAL_LOOKBACK_DAYS))
    sums = regression_sums(scored, ["user_id", "slot"], *basis)
    coefs = sums.groupBy("user_id").cogroup(days.groupBy("user_id")).applyInPandas(
        _fitted, "user_id long, day int, coef array<double>")
    at = F.timestamp_add("HOUR", F.col("day") * 24 + F.col("hour"), ts_lit(EPOCH))
    return hours.join(coefs, ["user_id", "day"]).select("user_id", "day", "hour", predicted(at, "coef", *basis).alias("seasonal"))


def scored_forecasts(ev: DataFrame, tz: str = C.DEFAULT_TZ, made_at: timedelta = timedelta(hours=18)) -> DataFrame:
    """(user_id, day, hour, focus_score, n, p10, p50, p90, blended, seasonal): the
    forecasts for every hour in which ``n`` events got a score. Hours that lack one
    of the three are left out. ``day`` counts from 1970-01-01."""
    events = checkpointed(_in_slots(ev, tz, made_at))
    scored = events.where(F.col("focus_score").isNotNull())
    scores = scored.groupBy("user_id", "day", "hour", "focus_score").agg(F.count("*").alias("n"))
    hours = checkpointed(scores.select("user_id", "day", "hour").distinct())
    days = hours.select("user_id", "day").distinct()
    slot = ["user_id", "day", "hour"]
    return (scores.join(_quantiles(scored, hours, days), slot).join(_blended(events, scored, hours, days), slot)
            .join(_seasonal(scored, hours, days), slot))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per user and model, how far forecasts were from the scores."""
    value = {"quantile": "p50", "blended": "blended", "seasonal": "seasonal"}
    inside = F.col("focus_score").between(F.col("p10"), F.col("p90"))
    models = F.array(*[F.struct(F.lit(model).alias("model"), F.abs(F.col("focus_score") - F.col(column)).alias("error"),
                                (F.when(inside, 1.0).otherwise(0.0) if model == "quantile" else F.lit(None).cast("double"))
                                .alias("inside")) for model, column in value.items()])
    rows = forecasts.select("user_id", "n", F.explode(models).alias("m")).select("user_id", "n", "m.*")
    mean = lambda column: F.sum(F.col("n") * F.col(column)) / F.sum("n")
    return rows.groupBy("user_id", "model").agg(
        F.sum("n").alias("scores"), round_half_up(mean("error"), 6).alias("mean_abs_error"), mean("inside").alias("band_share"))
