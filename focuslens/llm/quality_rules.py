"""Quality rules whose cutoffs keep a limit on wrongly rejected documents.

Fixed base rules reject very short and very repetitive texts. Further rules
bound a measure each. Their cutoffs are chosen per stratum (language) on
labelled documents: a set of cutoffs, one per rule, may be used only if an exact
binomial test shows that all its rules together reject few good documents. Sets
are tested in fixed orders, each set rejecting what the one before it rejects and
more, from the most lenient on up to the first failure. So the error probability
is shared among the strata and orders only, not among cutoffs or rules.

The limit covers the rules with chosen cutoffs, on documents that pass the base
rules. What the base rules reject comes on top and is not limited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslens.session import written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Each rule rejects a document whose measure exceeds the chosen cutoff.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", (3.0, 2.0, 1.0, 0.5, 0.3, 0.2)),
    "marks_per_word": ("n_marks", "n_words", (1.5, 1.0, 0.5, 0.3, 0.2)),
    "repeated_share": ("n_repeat_words", "n_words", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
    "same_line_share": ("n_dup_lines", "n_lines", (0.6, 0.5, 0.4, 0.3, 0.2)),
}
STEPS = [(rule, i) for rule, (*_, cutoffs) in RULES.items() for i in range(len(cutoffs))]
# Orders in which cutoffs join the set, with their shares of the error. Good texts repeat themselves more often than they
# are full of symbols, so repetition comes last. Where good texts do hold many symbols, that order ends before repetition
# is looked at; the second one tightens all rules alike.
ORDERS = (
    (0.9, sorted(STEPS, key=lambda step: (step[0] in ("repeated_share", "same_line_share"), step[1]))),
    (0.1, sorted(STEPS, key=lambda step: step[1])),
)
# Share of good documents that all rules together may reject, and the probability of exceeding it in any stratum.
FALSE_REJECTION = 0.02
ERROR = 0.05
# Strata whose cutoffs are sent to every task; beyond that, rows and cutoffs are joined by a shuffle.
FEW_STRATA = 10_000


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of ``text``.

    A null text counts like an empty one: all counts are 0. Three-word windows
    are compared by 64-bit hashes.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    rows = docs.withColumns({"words": words, "lines": lines})
    window = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    rows = rows.withColumn("windows", F.when(F.size("words") > 2, F.sort_array(window)))
    met = F.filter("windows", lambda x, i: (F.get("windows", i - 1)["hash"] == x["hash"])
                   | (F.get("windows", i + 1)["hash"] == x["hash"]))
    rows = rows.withColumn("repeats", F.sort_array(F.transform(met, lambda x: x["at"])))
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered["n"], F.lit(0)),
        "n_lines": F.size("lines"), "n_marks": F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit(""))),
    }
    rows = rows.withColumns({name: F.coalesce(count, F.lit(0)).cast("long") for name, count in counts.items()})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("words", "lines", "windows", "repeats")


def _measure(rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def binomial_tail(found: Column, n: Column, share: float) -> Column:
    """Probability of at most ``found`` successes in ``n`` trials of ``share``;
    1 where ``found`` is no less than expected, which no test would accept."""
    odds = F.log(F.lit(share / (1 - share)))
    first = n * F.log(F.lit(1 - share))
    total = F.aggregate(
        F.when(found > 0, F.sequence(F.lit(1).cast("long"), found)).otherwise(F.array().cast("array<long>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda t, i: F.struct((t["log"] + F.log((n - i + 1) / i) + odds).alias("log"),
                              (t["sum"] + F.exp(t["log"] + F.log((n - i + 1) / i) + odds)).alias("sum")))
    return F.when(found >= n * share, F.lit(1.0)).otherwise(total["sum"])


def select_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(stratum, one column per rule) with the cutoffs of the chosen set; null for a rule that it lacks.

    ``measured`` has doc_id, stratum and the counts; ``labels`` has doc_id and
    quality (1 good, 0 bad; null rows are left out, and of several labels of one
    document the lowest holds). Of the certified sets the one with the largest
    surplus of bad over good rejected documents is taken, then the most lenient
    of the first order that has it. Without enough labels nothing is certified
    and only the base rules act.
    """
    judged = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = F.col("quality") == 1
    counts, firsts, tests = [F.count_if(good).alias("good")], {}, []
    for order, (share, steps) in enumerate(ORDERS):
        firsts[f"first_{order}"] = F.least(*[
            F.when(_measure(rule) > RULES[rule][2][i], step) for step, (rule, i) in enumerate(steps)])
        chosen = dict.fromkeys(RULES)
        for step, (rule, i) in enumerate(steps):
            over, name = F.col(f"first_{order}") <= step, f"{order}_{step}"
            counts += [F.count_if(good & over).alias(f"good_{name}"), F.count_if(~good & over).alias(f"bad_{name}")]
            chosen[rule] = RULES[rule][2][i]
            cutoffs = F.struct(*[F.lit(cutoff).cast("double").alias(f"{key}_cutoff") for key, cutoff in chosen.items()])
            tests.append(F.struct(F.lit(share).alias("share"), F.lit(-step).alias("lenient"), F.col(f"good_{name}").alias("wrong"),
                                  F.col(f"bad_{name}").alias("caught"), cutoffs.alias("cutoffs")))
    table = written(measured.where("not base_failed").withColumns(firsts).join(judged, "doc_id")
                    .groupBy("stratum").agg(*counts), "holdouts")
    # A stratum with fewer good labels fails every test, even alone, and needs no share of the error.
    least = math.log(ERROR * max(share for share, _ in ORDERS)) / math.log(1 - FALSE_REJECTION)
    strata = max(1, table.where(F.col("good") >= least).count())
    tests = table.select("stratum", "good", F.explode(F.array(*tests)).alias("test")).select("stratum", "good", "test.*")
    # Wrong rejections only grow along an order, so no set after a failed one passes.
    chance = binomial_tail(F.col("wrong"), F.col("good"), FALSE_REJECTION)
    certified = tests.where((chance <= F.col("share") * ERROR / strata) & (F.col("caught") > F.col("wrong")))
    best = F.max(F.struct((F.col("caught") - F.col("wrong")).alias("surplus"), "share", "lenient", "cutoffs"))
    return certified.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.cutoffs.*")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: the base rules and every certified cutoff let the row pass."""
    if cutoffs.count() <= FEW_STRATA:
        cutoffs = F.broadcast(cutoffs)
    over = F.lit(False)
    for rule in RULES:
        over |= F.coalesce(_measure(rule) > F.col(f"{rule}_cutoff"), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~(F.col("base_failed") | over))


def _measured(docs: DataFrame, *others: Column | str) -> DataFrame:
    return with_measures(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"), *others)).drop("text")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    Rows without a language form a stratum of their own. Repeated rows and null
    doc_ids get a verdict like any other. Of other columns none is read.
    """
    measured = written(_measured(docs), "measures")
    return judge(measured, written(select_cutoffs(measured, labels), "cutoffs"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, that pass the rules."""
    measured = written(_measured(docs, F.struct("*").alias("row")), "measures")
    cutoffs = written(select_cutoffs(measured, labels), "cutoffs")
    return judge(measured, cutoffs).where("kept").select("row.*")
