"""Activity classification rules as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import strip_ws


def contains_any(text: Column, words) -> Column:
    """True when ``text`` contains any of ``words`` (plain substrings)."""
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def first_word_present(text: Column, words) -> Column:
    """The first of ``words``, in list order, that ``text`` contains, else null."""
    return F.coalesce(*[F.when(text.contains(w), F.lit(w)) for w in words])


def activity_class(event_type: Column, classification: Column) -> Column:
    """Productive, Waste or Neutral.

    A stored classification of productive/waste/neutral (any case and
    surrounding space) wins; otherwise the lower-cased type decides.
    """
    c = F.lower(strip_ws(classification))
    t = F.lower(F.coalesce(event_type, F.lit("")))
    return (F.when(c == "productive", "Productive")
            .when(c == "waste", "Waste")
            .when(c == "neutral", "Neutral")
            .when(contains_any(t, C.CLASS_PRODUCTIVE_TOKENS), "Productive")
            .when(contains_any(t, C.CLASS_WASTE_TOKENS), "Waste")
            .otherwise("Neutral"))


def productive_flag(event_type: Column, classification: Column) -> Column:
    """Feature rule: type names focused work, or classification is exactly
    'productive' after lower-casing (no stripping)."""
    t = F.lower(F.coalesce(event_type, F.lit("")))
    c = F.lower(F.coalesce(classification, F.lit("")))
    return contains_any(t, C.FLAG_PRODUCTIVE_TOKENS) | (c == "productive")


def waste_flag(event_type: Column, classification: Column) -> Column:
    t = F.lower(F.coalesce(event_type, F.lit("")))
    c = F.lower(F.coalesce(classification, F.lit("")))
    return contains_any(t, C.FLAG_WASTE_TOKENS) | (c == "waste")


def type_matches(event_type: Column, tokens) -> Column:
    """Case-insensitive substring match of the type against ``tokens``."""
    return contains_any(F.lower(F.coalesce(event_type, F.lit(""))), tokens)


def keyword_fallback(text: Column) -> Column:
    """struct(class, confidence) from fixed keyword lists on lower-cased text."""
    t = F.lower(F.coalesce(text, F.lit("")))
    return (F.when(contains_any(t, C.FALLBACK_WASTE_WORDS),
                   F.struct(F.lit("Waste").alias("class"), F.lit(C.FALLBACK_WASTE_CONFIDENCE).alias("confidence")))
            .when(contains_any(t, C.FALLBACK_PRODUCTIVE_WORDS),
                  F.struct(F.lit("Productive").alias("class"),
                           F.lit(C.FALLBACK_PRODUCTIVE_CONFIDENCE).alias("confidence")))
            .otherwise(F.struct(F.lit("Neutral").alias("class"),
                                F.lit(C.FALLBACK_NEUTRAL_CONFIDENCE).alias("confidence"))))


def extract_app(title: Column) -> Column:
    """Application name: the text after the last ' - ' (split left to right),
    stripped; with no separator the stripped title, or 'Unknown' if blank."""
    has_sep = title.contains(" - ")
    whole = strip_ws(title)
    return (F.when(title.isNull(), F.lit(None))
            .when(has_sep, strip_ws(F.split_part(title, F.lit(" - "), F.lit(-1))))
            .when(whole == "", F.lit("Unknown"))
            .otherwise(whole))


# Outcomes of the title rules, indexed by rule number (0 = no activity).
_RULE_TYPE = (None, "Deep Work", "Algorithm Practice", "Study", "Study", "Neutral", "Waste", "Neutral")
_RULE_CLASS = (None, "Productive", "Productive", "Productive", "Productive", "Neutral", "Waste", "Neutral")
_RULE_PLATFORM = (None, "IDE", "Browser", "PDF/Notes", "YouTube", "YouTube", None, None)
_RULE_CONTEXT = (None, "Coding", "Interview Prep", "University Curriculum", "Learning", None, None, None)


def _pick(values, rule: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), rule + 1)


def _title_rule(title: Column, lower: Column) -> Column:
    """Number of the first rule that fires on a title (0 = no activity)."""
    youtube = lower.contains("youtube")
    return (F.when(title.isNull() | (title == ""), F.lit(0))
            .when(contains_any(lower, C.EDITOR_WORDS), F.lit(1))
            .when(contains_any(lower, C.ALGORITHM_SITE_WORDS), F.lit(2))
            .when(contains_any(lower, C.STUDY_DOC_WORDS), F.lit(3))
            .when(youtube & contains_any(lower, C.LEARNING_WORDS), F.lit(4))
            .when(youtube, F.lit(5))
            .when(contains_any(lower, C.WASTE_WORDS), F.lit(6))
            .otherwise(F.lit(7)))


def with_title_type(df: DataFrame, title: str = "window_title", out: str = "atype") -> DataFrame:
    """Add only the activity type that ``with_title_category`` gives."""
    lt, rule = f"_{out}_lt", f"_{out}_rule"
    df = df.withColumn(lt, F.lower(F.col(title))).withColumn(rule, _title_rule(F.col(title), F.col(lt)))
    return df.withColumn(out, _pick(_RULE_TYPE, F.col(rule))).drop(lt, rule)


def with_title_category(df: DataFrame, title: str = "window_title", out: str = "cat") -> DataFrame:
    """Add struct ``out`` (event_type, classification, platform, context,
    trigger, app) by the poller's first-match rules on ``title``; null for a
    null or empty title.

    The lower-cased title and the number of the rule that fires are computed
    once per row in their own projections; the struct fields are then
    lookups by rule number.
    """
    lt, rule, trig = f"_{out}_lt", f"_{out}_rule", f"_{out}_trigger"
    df = df.withColumn(lt, F.lower(F.col(title)))
    t = F.col(lt)
    df = df.withColumn(rule, _title_rule(F.col(title), t))
    r = F.col(rule)
    df = df.withColumn(trig, F.when(r == 4, first_word_present(t, C.LEARNING_WORDS))
                       .when(r == 6, first_word_present(t, C.WASTE_WORDS)))
    value = F.struct(_pick(_RULE_TYPE, r).alias("event_type"), _pick(_RULE_CLASS, r).alias("classification"),
                     _pick(_RULE_PLATFORM, r).alias("platform"), _pick(_RULE_CONTEXT, r).alias("context"),
                     F.col(trig).alias("trigger"), extract_app(F.col(title)).alias("app"))
    return df.withColumn(out, F.when(r == 0, F.lit(None)).otherwise(value)).drop(lt, rule, trig)
