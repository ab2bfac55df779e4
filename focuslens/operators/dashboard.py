"""Dashboard aggregates: today, streak, weekly trend, heatmap, rollups.

``today_events`` and ``week_events`` cut a slice out of the raw event table for
the reporting instant ``as_of`` (UTC) and the zone ``tz``. Their scans are bounded
on the raw UTC ``start_time`` so the bounds reach Parquet; local dates are then
derived from the surviving rows only. The operators over a day or a week take
such a slice, so that several can share one, and the ``users`` frame (one row per
account, so accounts without events still get a row) where the result has one row
per user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions import classify as K
from focuslens.functions import text as T
from focuslens.functions.core import local_day_start_utc, local_today, round_half_up, week_bounds
from focuslens.operators.events import enrich
from focuslens.sources.tables import between, until


def today_events(ev: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    today = local_today(as_of, tz)
    out = enrich(between(ev, local_day_start_utc(today, tz), as_of), tz)
    return out.where(F.col("local_date") == F.lit(today))


def week_events(ev: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    first, _, start_utc = week_bounds(as_of, tz)
    out = enrich(between(ev, start_utc, as_of), tz)
    return out.where(F.col("local_date") >= F.lit(first))


def deep_work_today(today: DataFrame, users: DataFrame) -> DataFrame:
    """Minutes today of events whose type mentions deep work."""
    per_user = (today
                .where(K.type_matches(F.col("event_type"), C.DEEP_WORK_TOKENS))
                .groupBy("user_id").agg(F.sum("duration_minutes").alias("m")))
    return (users.join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("m", F.lit(0)).cast("bigint").alias("deep_work_minutes")))


def best_focus_hour(today: DataFrame, users: DataFrame) -> DataFrame:
    """Today's local hour with the highest mean focus, as 'HH:00'; ties → earliest."""
    hourly = (today.where(F.col("focus_score").isNotNull())
              .groupBy("user_id", "hour").agg(F.avg("focus_score").alias("m")))
    best = hourly.groupBy("user_id").agg(
        F.max_by("hour", F.struct(F.col("m"), -F.col("hour"))).alias("h"))
    return (users.join(best, "user_id", "left")
            .select("user_id", F.when(F.col("h").isNotNull(),
                                      F.concat(F.lpad(F.col("h").cast("string"), 2, "0"), F.lit(":00")))
                    .alias("best_focus_hour")))


def deep_work_days(ev: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Distinct local dates with a deep-work event, over all history."""
    return (enrich(until(ev, as_of), tz)
            .where(K.type_matches(F.col("event_type"), C.DEEP_WORK_TOKENS))
            .select("user_id", "local_date").distinct())


def deep_work_streak(ev: DataFrame, users: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Consecutive deep-work days ending today (0 when today has none).

    With distinct days ranked newest first, day k belongs to the streak
    exactly when it lies k-1 days before today; the per-user window runs over
    distinct dates, so its size is bounded by the calendar, not the data.
    """
    today = local_today(as_of, tz)
    days = deep_work_days(ev, as_of, tz)
    rn = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("local_date").desc()))
    streak = (days.withColumn("rn", rn)
              .groupBy("user_id")
              .agg(F.count_if(F.datediff(F.lit(today), F.col("local_date")) == F.col("rn") - 1).alias("s")))
    return users.join(streak, "user_id", "left").select(
        "user_id", F.coalesce("s", F.lit(0)).cast("int").alias("streak_days"))


def _week_dates(users: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    first, today, _ = week_bounds(as_of, tz)
    return users.select("user_id", F.explode(F.sequence(F.lit(first), F.lit(today))).alias("local_date"))


def weekly_trend(week: DataFrame, users: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Per user and each of the week's seven dates: mean focus (2 places) and
    minutes of events whose type names focused study work; empty days kept."""
    daily = (week
             .where(K.type_matches(F.col("event_type"), C.FOCUSED_WORK_TOKENS))
             .groupBy("user_id", "local_date")
             .agg(F.avg("focus_score").alias("f"), F.sum("duration_minutes").alias("m")))
    return (_week_dates(users, as_of, tz).join(daily, ["user_id", "local_date"], "left")
            .select("user_id", "local_date", round_half_up("f", 2).alias("avg_focus"),
                    F.coalesce("m", F.lit(0)).cast("bigint").alias("total_minutes")))


def focus_heatmap(week: DataFrame, users: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Dense 7×24 grid of mean focus (2 places) per day index and local hour."""
    first, _, _ = week_bounds(as_of, tz)
    cells = (week.where(F.col("focus_score").isNotNull())
             .withColumn("day_index", F.datediff(F.col("local_date"), F.lit(first)))
             .groupBy("user_id", "day_index", "hour").agg(F.avg("focus_score").alias("f")))
    grid = (users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_index"))
            .select("user_id", "day_index", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return (grid.join(cells, ["user_id", "day_index", "hour"], "left")
            .select("user_id", F.col("day_index").cast("int"), F.col("hour").cast("int"),
                    round_half_up("f", 2).alias("avg_focus")))


def heatmap_coverage(heatmap: DataFrame) -> DataFrame:
    """Populated cells and their focus bands per user."""
    v = F.col("avg_focus")
    return heatmap.groupBy("user_id").agg(
        F.count(v).cast("int").alias("populated"),
        F.count_if(v >= 8).cast("int").alias("band_8"),
        F.count_if((v >= 6) & (v < 8)).cast("int").alias("band_6"),
        F.count_if((v >= 4) & (v < 6)).cast("int").alias("band_4"),
        F.count_if((v >= 2) & (v < 4)).cast("int").alias("band_2"),
        F.count_if(v < 2).cast("int").alias("band_low"),
        F.count_if(v.isNull()).cast("int").alias("empty"))


def hour_profile(heatmap: DataFrame) -> DataFrame:
    """Unweighted mean of each hour's non-null rounded heatmap cells."""
    return (heatmap.where(F.col("avg_focus").isNotNull())
            .groupBy("user_id", "hour")
            .agg(F.avg("avg_focus").alias("hour_mean"), F.count("*").cast("int").alias("cells")))


def best_focus_window(profile: DataFrame) -> DataFrame:
    """Best pair of adjacent hours (h, h+1), no wrap; ties → earliest h."""
    nxt = profile.select("user_id", (F.col("hour") - 1).alias("hour"), F.col("hour_mean").alias("next_mean"))
    pairs = (profile.join(nxt, ["user_id", "hour"], "inner")
             .withColumn("window_score", (F.col("hour_mean") + F.col("next_mean")) / 2))
    best = pairs.groupBy("user_id").agg(
        F.max_by(F.struct("hour", "window_score"),
                 F.struct(F.round("window_score", 9), -F.col("hour"))).alias("b"))
    return best.select("user_id", F.col("b.hour").cast("int").alias("start_hour"),
                       F.col("b.window_score").alias("window_score"))


def class_totals(week: DataFrame, users: DataFrame) -> DataFrame:
    """Week minutes per class; all three classes present for every user."""
    sums = week.groupBy("user_id", "class").agg(F.sum("duration_minutes").alias("m"))
    grid = users.select("user_id", F.explode(F.array(*[F.lit(c) for c in C.CLASSES])).alias("class"))
    return (grid.join(sums, ["user_id", "class"], "left")
            .select("user_id", "class", F.coalesce("m", F.lit(0)).cast("bigint").alias("minutes")))


def _wide_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("class") == c, F.col("minutes")).otherwise(F.lit(0))).cast("bigint").alias(c.lower())
          for c in C.CLASSES])


def week_shares(totals: DataFrame) -> DataFrame:
    """Total minutes and productive/waste percentages (1 place; 0 when total ≤ 0)."""
    w = _wide_totals(totals).withColumn("total", F.col("productive") + F.col("neutral") + F.col("waste"))
    pct = lambda c: F.when(F.col("total") > 0, round_half_up(F.lit(100.0) * F.col(c) / F.col("total"), 1)) \
        .otherwise(F.lit(0.0))
    return w.select("user_id", F.col("total").cast("bigint").alias("total_minutes"),
                    pct("productive").alias("productive_pct"), pct("waste").alias("waste_pct"))


def today_analysis(today: DataFrame, users: DataFrame) -> DataFrame:
    """Today's minutes per class and mean focus (2 places)."""
    s = lambda c: F.sum(F.when(F.col("class") == c, F.col("duration_minutes")).otherwise(F.lit(0)))
    agg = today.groupBy("user_id").agg(s("Productive").alias("p"), s("Neutral").alias("n"), s("Waste").alias("w"),
                                   F.avg("focus_score").alias("f"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return users.join(agg, "user_id", "left").select(
        "user_id", z("p").alias("productive_minutes"), z("n").alias("neutral_minutes"),
        z("w").alias("waste_minutes"), round_half_up("f", 2).alias("avg_focus"))


def with_activity(events: DataFrame) -> DataFrame:
    """Add the ``label`` and ``app`` that the rollup groups by."""
    return events.withColumns({"label": T.rollup_label(F.col("event_type"), F.col("meta"), F.col("metadata")),
                               "app": T.rollup_app(F.col("meta"), F.col("metadata"))})


def activity_rollup(week: DataFrame) -> DataFrame:
    """Minutes, sessions and last local start per (label, app, class)."""
    return (week.groupBy("user_id", "label", "app", "class")
            .agg(F.sum("duration_minutes").cast("bigint").alias("minutes"),
                 F.count("*").cast("bigint").alias("sessions"),
                 F.max("local_time").alias("last_seen")))


def top_activities(rollup: DataFrame, k: int = C.TOP_ACTIVITIES) -> DataFrame:
    """Top k rollup rows per user by minutes; ties → most recently seen, then
    label, app, class.  ``rank <= k`` lets Spark limit each group before the
    shuffle."""
    order = Window.partitionBy("user_id").orderBy(F.col("minutes").desc(), F.col("last_seen").desc(),
                                                  "label", "app", "class")
    return (rollup.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "label", "app", "class", "minutes", "sessions",
                    "last_seen"))


def top_drivers(top: DataFrame, users: DataFrame) -> DataFrame:
    """Best-ranked Waste and Productive labels within the top activities."""
    pick = lambda c: F.min_by(F.when(F.col("class") == c, F.col("label")),
                              F.when(F.col("class") == c, F.col("rank")))
    d = top.groupBy("user_id").agg(pick("Waste").alias("top_waste_label"),
                                   pick("Productive").alias("top_productive_label"))
    return users.join(d, "user_id", "left").select("user_id", "top_waste_label", "top_productive_label")
