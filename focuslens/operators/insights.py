"""Rule-based insight messages, language-model prompts and cleaning of
generated responses.  The wording is our own; the triggers and numbers are
what the rules decide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens import config as C

# Shown when a generated response yields no usable line.
NO_INSIGHT_NOTICE = (
    "No usable insight came back from the local language model.",
    "Advice written for you appears here after the next successful run.",
    "Meanwhile, the rule-based insights above still apply.",
)

PROMPT_INSTRUCTION = ("You are a productivity coach. From the week's activity summary below, write three concise "
                      "insights, each with one concrete action.\n")


def _wide(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("class") == c, F.col("minutes")).otherwise(F.lit(0))).alias(c.lower())
          for c in C.CLASSES])


def seed_insights(window: DataFrame, totals: DataFrame, users: DataFrame) -> DataFrame:
    """Best two-hour window message and a waste-over-productive warning."""
    start = F.col("start_hour")
    label = F.concat(F.lpad(start.cast("string"), 2, "0"), F.lit(":00-"),
                     F.lpad((start + 2).cast("string"), 2, "0"), F.lit(":00"))
    best = (window.join(users, "user_id", "left_semi")
            .select("user_id", F.lit("best_window").alias("rule_id"), start.cast("int").alias("window_start"),
                    label.alias("window_label"),
                    F.format_string("Your focus peaks around %s; protect that block for deep work.", label)
                    .alias("message")))
    warn = (_wide(totals).join(users, "user_id", "left_semi").where(F.col("waste") > F.col("productive"))
            .select("user_id", F.lit("waste_over_productive").alias("rule_id"),
                    F.lit(None).cast("int").alias("window_start"), F.lit(None).cast("string").alias("window_label"),
                    F.lit("Distracting time exceeded productive time this week; try blocking social apps.")
                    .alias("message")))
    return best.unionByName(warn)


def rule_insights(totals: DataFrame) -> DataFrame:
    """Advice from the week's class split when no language model is available."""
    w = _wide(totals).withColumn("total", F.col("productive") + F.col("neutral") + F.col("waste"))
    wp = 100.0 * F.col("waste") / F.col("total")
    pp = 100.0 * F.col("productive") / F.col("total")
    has = F.col("total") > 0
    waste_high = has & (wp >= 30)
    prod_high = has & (pp >= 50)
    neutral_over = has & (F.col("neutral") > F.col("productive"))
    rule = lambda rid, cond, pct, msg: F.when(cond, F.struct(F.lit(rid).alias("rule_id"),
                                                             pct.cast("double").alias("pct"), F.lit(msg).alias("message")))
    nul = F.lit(None)
    fired = F.array_compact(F.array(
        rule("no_data", ~has, nul, "No tracked time this week yet; log a few sessions to get advice."),
        rule("waste_high", waste_high, wp, "Distracting apps took at least 30% of your week; schedule app blocks."),
        rule("productive_high", prod_high, pp, "At least half of your week was productive; keep the routine."),
        rule("neutral_over_productive", neutral_over, nul,
             "Neutral activity outweighed productive work; convert one neutral block into focused study."),
        rule("stable", has & ~waste_high & ~prod_high & ~neutral_over, nul,
             "Your week is balanced; aim for one extra deep-work block.")))
    return w.select("user_id", F.explode(fired).alias("r")).select("user_id", "r.rule_id", "r.pct", "r.message")


def insight_prompts(totals: DataFrame, top: DataFrame, users: DataFrame, n_top: int = 3) -> DataFrame:
    """One prompt per user with class totals and the top activities as JSON."""
    acts = (top.where(F.col("rank") <= n_top).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "label", "class", "minutes"))).alias("a")))
    j = users.join(_wide(totals), "user_id", "left").join(acts, "user_id", "left")
    items = F.transform(F.coalesce("a", F.array().cast("array<struct<rank:int,label:string,class:string,minutes:bigint>>")),
                        lambda x: F.struct(x["label"].alias("label"), x["class"].alias("classification"),
                                           x["minutes"].alias("minutes")))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    data = F.to_json(F.struct(z("productive").alias("productive_minutes"), z("neutral").alias("neutral_minutes"),
                              z("waste").alias("waste_minutes"), items.alias("top_activities")))
    return j.select("user_id", data.alias("data_json"),
                    F.concat(F.lit(PROMPT_INSTRUCTION), data).alias("prompt"))


def clean_insights(responses: DataFrame, keep: int = 3, min_chars: int = 8) -> DataFrame:
    """Split responses into lines, trim dashes and spaces, keep the first
    ``keep`` lines longer than ``min_chars`` characters."""
    lines = F.split(F.coalesce(F.col("response"), F.lit("")),
                    r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]")
    cleaned = F.transform(
        F.filter(lines, lambda l: F.regexp_replace(l, r"(?U)^\s+$", "") != ""),
        lambda l: F.regexp_replace(F.regexp_replace(l, r"^[- ]+|[- ]+$", ""), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", ""))
    kept = F.slice(F.filter(cleaned, lambda l: F.length(l) > min_chars), 1, keep)
    has = F.size(kept) > 0
    return responses.select(
        "response_id", "user_id",
        F.when(has, kept).otherwise(F.array(*[F.lit(s) for s in NO_INSIGHT_NOTICE])).alias("insights"),
        F.when(has, "local_llm").otherwise("local_llm_required").alias("source"))
