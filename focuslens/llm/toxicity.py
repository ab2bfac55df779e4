"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model learns how pairs of terms act together, so
an insult may count for more next to the people it is aimed at. Terms are the
text's words and their first four and five letters, which catch the inflected
forms of a stem. Terms that tell nothing about the label are dropped first, so a
pair is learnt only where each of its terms alone tells a little.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.llm.filters import where_computed
from focuslens.session import written

TERM_BITS = 18
# Chance that any term without a bearing on the label is kept.
BY_CHANCE = 0.01
# At most so many labelled documents, chosen by the hash of their ids, are learnt from.
LEARNT = 20_000
FOLDS = 5


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of all ids, by checksum; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def _stems(letters: int):
    """The first letters of every word, marked with their number."""
    return F.array_distinct(F.transform("words", lambda word: F.concat(F.lit(f"{letters}:"), F.substring(word, 1, letters))))


def _with_terms(docs: DataFrame) -> DataFrame:
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), ""))
    docs = docs.withColumn("words", words)
    stems = [_stems(letters) for letters in (4, 5)]
    return docs.withColumn("terms", F.concat("words", *stems)).drop("words")


def train(docs: DataFrame, labels: DataFrame, learnt: int = LEARNT) -> PipelineModel | None:
    """Learn ``labels.toxic`` from the documents that are not held out.

    Null labels are left out; of several labels of one document the highest
    holds. Without documents of both classes, or terms that tell them apart,
    there is no model.
    """
    known = (labels.where("toxic is not null and doc_id is not null").where(~is_held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(learnt))
    # ``learnt`` bounds the size of the side that is sent to every task.
    rows = _with_terms(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).select("terms", "label")
    rows = written(rows, "toxicity-sample")
    if rows.select("label").distinct().count() < 2:
        return None
    hashed = HashingTF(inputCol="terms", outputCol="hashed", numFeatures=1 << TERM_BITS, binary=True)
    rows = written(hashed.transform(rows).select("hashed", "label"), "toxicity-terms")
    chosen = UnivariateFeatureSelector(featuresCol="hashed", outputCol="features", labelCol="label", selectionMode="fwe")
    chosen = chosen.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(BY_CHANCE).fit(rows)
    if not chosen.selectedFeatures:
        return None
    machine = FMClassifier(factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, seed=7)
    return PipelineModel([hashed, chosen, machine.fit(written(chosen.transform(rows).select("features", "label"), "toxicity-terms"))])


def with_scores(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to rows with a
    ``text``; a null text is scored like an empty one. Without a model all score 0."""
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    scored = model.transform(_with_terms(docs))
    score = vector_to_array("probability")[1]
    names = [F.col(f"`{name}`") for name in docs.columns]
    return scored.select(*names, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``."""
    return with_scores(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted")


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, that are not predicted toxic."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return where_computed(with_scores(rows, train(docs, labels)), "predicted = 0").select("row.*")
