"""Text embeddings, class prototypes, prototype classification, spherical
k-means, and the quality report of stored predictions.

Vector sums use Spark ML's ``Summarizer`` aggregate, which combines partial
sums per partition before the shuffle. The vectors of busy accounts, which hold a
large share of all events, are never shuffled by account: there are few of
these, so their prototypes and centroids are broadcast to where the vectors are.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions import classify as K
from focuslens.functions.core import round_half_up
from focuslens.functions.vectors import dot, round_elements, with_hash_embedding, with_normalized, zeros
from focuslens.operators.events import enrich, with_event_text
from focuslens.session import checkpointed
from focuslens.sources.tables import lookback


def lookback_vectors(ev: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ,
                     days: int = C.EMBEDDING_LOOKBACK_DAYS, dim: int = C.HASH_DIM) -> DataFrame:
    """Lookback events with text, hash vector and activity class."""
    e = with_event_text(enrich(lookback(ev, as_of, days=days), tz))
    return with_hash_embedding(e, "text", "vec", dim).select("event_id", "user_id", "start_time", "text", "vec",
                                                             "class")


def with_busy(vectors: DataFrame, least: int = 10_000) -> DataFrame:
    """Checkpoint vectors and add ``busy``: whether their user has more than a
    thousandth of all vectors, and more than ``least``. Fewer than a thousand users
    can have so many, so tables of one row for each of them can be broadcast."""
    if "busy" in vectors.columns:
        return vectors
    most = max(vectors.count() // 1000, least)
    busy = (vectors.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > most)
            .select("user_id", F.lit(True).alias("busy")))
    rows = vectors.join(F.broadcast(busy), "user_id", "left")
    return checkpointed(rows.withColumn("busy", F.coalesce("busy", F.lit(False))))


def _vector_sum(vec: str) -> F.Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vec))))


def class_prototypes(vectors: DataFrame, dim: int = C.HASH_DIM) -> DataFrame:
    """Normalised mean vector per (user, class); absent classes get zeros."""
    sums = vectors.groupBy("user_id", "class").agg(_vector_sum("vec").alias("s"), F.count("*").alias("n"))
    grid = (vectors.select("user_id").distinct()
            .select("user_id", F.explode(F.array(*[F.lit(c) for c in C.CLASSES])).alias("class")))
    j = grid.join(sums, ["user_id", "class"], "left").withColumn("s", F.coalesce("s", zeros(dim)))
    # The mean and the sum point the same way, so normalising the sum gives
    # the normalised mean.
    return with_normalized(j, "s", "prototype").select(
        "user_id", "class", "prototype", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_events"))


def _prototype_rows(protos: DataFrame) -> DataFrame:
    """One row per user with the three prototypes in class order."""
    pick = lambda c: F.max_by(F.when(F.col("class") == c, F.col("prototype")),
                              F.when(F.col("class") == c, F.lit(1)))
    return protos.groupBy("user_id").agg(*[pick(c).alias(f"proto_{i}") for i, c in enumerate(C.CLASSES)])


def prototype_classify(vectors: DataFrame, protos: DataFrame,
                       threshold: float = C.PROTOTYPE_THRESHOLD) -> DataFrame:
    """Softmax over the dot products with the user's prototypes; argmax in
    class order on 9-place values; keyword fallback below ``threshold``."""
    vectors, rows = with_busy(vectors), _prototype_rows(protos)
    few = rows.join(vectors.where("busy").select("user_id").distinct(), "user_id", "left_semi")
    j = vectors.where("not busy").join(rows, "user_id").unionByName(vectors.where("busy").join(F.broadcast(few), "user_id"))
    for i in range(3):
        j = j.withColumn(f"s{i}", dot(F.col("vec"), F.col(f"proto_{i}")))
    m = F.greatest("s0", "s1", "s2")
    j = j.withColumn("_m", m)
    for i in range(3):
        j = j.withColumn(f"e{i}", F.exp(F.col(f"s{i}") - F.col("_m")))
    total = F.col("e0") + F.col("e1") + F.col("e2")
    for i in range(3):
        j = j.withColumn(f"p{i}", F.col(f"e{i}") / total)
    r = [F.round(F.col(f"p{i}"), 9) for i in range(3)]
    best = (F.when((r[0] >= r[1]) & (r[0] >= r[2]), F.struct(F.lit(C.CLASSES[0]).alias("c"), F.col("p0").alias("p")))
            .when(r[1] >= r[2], F.struct(F.lit(C.CLASSES[1]).alias("c"), F.col("p1").alias("p")))
            .otherwise(F.struct(F.lit(C.CLASSES[2]).alias("c"), F.col("p2").alias("p"))))
    j = j.withColumn("_best", best).withColumn("_fb", K.keyword_fallback(F.col("text")))
    unsure = F.col("_best.p") < threshold
    return j.select(
        "event_id", "user_id", "start_time", "text", "vec",
        F.when(unsure, F.col("_fb.class")).otherwise(F.col("_best.c")).alias("predicted_class"),
        F.when(unsure, F.col("_fb.confidence")).otherwise(F.col("_best.p")).alias("raw_confidence"),
        unsure.alias("used_fallback"))


def _clusters(vectors: DataFrame, sent: Callable[[DataFrame], DataFrame], k: int, steps: int) -> DataFrame:
    """The assignments of the last step; ``sent`` marks how a step's centroids reach the vectors.

    Each step joins the vectors to their user's centroid row and sums the
    members per (user, cluster) with a partial aggregate, then gathers each
    user's at most k sums.  The old centroids travel along the aggregates, so
    each step's centroid table depends on the previous one only once and the
    whole iteration is one linear plan.
    """
    w = Window.partitionBy("user_id").orderBy("start_time", "event_id")
    seeds = (vectors.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
             .select("user_id", (F.col("rn") - 1).cast("int").alias("cluster"), F.col("vec").alias("c")))
    table = seeds.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("cluster", "c"))).alias("cs"))
    assigned = None
    for step in range(steps):
        a = (vectors.select("event_id", "user_id", "vec").join(sent(table), "user_id")
             .withColumn("d", F.transform("cs", lambda x: F.round(dot(F.col("vec"), x["c"]), 9))))
        assigned = a.withColumn("cluster_id", (F.array_position("d", F.array_max("d")) - 1).cast("int"))
        if step == steps - 1:
            break
        sums = (assigned.groupBy("user_id", "cluster_id")
                .agg(F.any_value("cs").alias("cs"), _vector_sum("vec").alias("s")))
        per_user = sums.groupBy("user_id").agg(
            F.any_value("cs").alias("cs"),
            F.map_from_entries(F.collect_list(F.struct("cluster_id", "s"))).alias("m"))

        def update(x):
            part = F.element_at(F.col("m"), x["cluster"])
            n = F.sqrt(F.aggregate(part, F.lit(0.0), lambda acc, v: acc + v * v))
            unit = F.when(n > 0, F.transform(part, lambda v: v / n)).otherwise(F.transform(part, lambda v: v * 0.0))
            return F.struct(x["cluster"].alias("cluster"),
                            F.when(part.isNotNull(), unit).otherwise(x["c"]).alias("c"))

        table = per_user.select("user_id", F.transform("cs", update).alias("cs"))
    return assigned.select("event_id", "user_id", "cluster_id")


def spherical_kmeans(vectors: DataFrame, k: int = C.KMEANS_K, steps: int = C.KMEANS_STEPS) -> DataFrame:
    """Cosine k-means per user with the first k vectors (by start_time,
    event_id) as seeds; returns the assignment of the last step, made before
    that step's centroid update."""
    vectors = with_busy(vectors)
    # One shuffle serves all steps. Its number of tasks is given, as their work is far larger than their bytes.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _clusters(vectors.where("not busy").repartition(tasks, "user_id"), lambda table: table, k, steps)
    busy = vectors.where("busy")
    return found if busy.isEmpty() else found.unionByName(_clusters(busy, F.broadcast, k, steps))


def representation(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prototype classification and cluster ids of lookback vectors."""
    protos = class_prototypes(vectors)
    classified = prototype_classify(vectors, protos)
    clusters = spherical_kmeans(vectors)
    return classified, clusters


def embedding_rows(classified: DataFrame, clusters: DataFrame, version: str = C.CLASSIFIER_VERSION) -> DataFrame:
    """Rows for the stored embedding table (without timestamps)."""
    return classified.join(clusters.select("event_id", "cluster_id"), "event_id", "left").select(
        "event_id", "user_id", F.col("text").alias("text_input"), round_elements(F.col("vec"), 6).alias("embedding"),
        "predicted_class", round_half_up("raw_confidence", 4).alias("confidence"), "used_fallback", "cluster_id",
        F.lit(version).alias("classifier_version"))


def representation_summary(classified: DataFrame, users: DataFrame) -> DataFrame:
    g = classified.groupBy("user_id").agg(
        F.count("*").alias("processed"), F.count_if("used_fallback").alias("fallback_count"),
        *[F.count_if(F.col("predicted_class") == c).alias(c.lower()) for c in C.CLASSES],
        F.avg("raw_confidence").alias("c"))
    has = F.col("processed").isNotNull()
    n = lambda c: F.when(has, F.col(c)).cast("bigint")
    return users.join(g, "user_id", "left").select(
        "user_id", F.when(has, "ok").otherwise("no_events").alias("status"),
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"), n("fallback_count").alias("fallback_count"),
        n("productive").alias("productive"), n("neutral").alias("neutral"), n("waste").alias("waste"),
        round_half_up("c", 4).alias("avg_confidence"))


def embeddings_with_events(emb: DataFrame, ev: DataFrame, as_of: datetime,
                           days: int = C.QUALITY_LOOKBACK_DAYS) -> DataFrame:
    """Recently updated stored embeddings joined to their events."""
    recent = lookback(emb, as_of, days=days, column="updated_at")
    e = enrich(ev.select("event_id", "user_id", "event_type", "metadata", "start_time"))
    return recent.join(e, ["event_id", "user_id"]).select(
        "event_id", "user_id", "predicted_class", "confidence", "used_fallback", "text_input", "updated_at",
        "start_time", F.col("class").alias("event_class"))


def classification_quality(joined: DataFrame, users: DataFrame) -> DataFrame:
    g = joined.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.avg((F.col("predicted_class") == F.col("event_class")).cast("double")).alias("agree"),
        F.avg("confidence").alias("conf"), F.avg(F.col("used_fallback").cast("double")).alias("fb"),
        *[F.count_if(F.col("predicted_class") == c).alias(c.lower()) for c in C.CLASSES])
    has = F.col("n").isNotNull()
    n = lambda c: F.when(has, F.col(c)).cast("bigint")
    return users.join(g, "user_id", "left").select(
        "user_id", F.when(has, "ok").otherwise("no_embeddings").alias("status"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("sample_size"),
        round_half_up("agree", 4).alias("agreement"), round_half_up("conf", 4).alias("avg_confidence"),
        round_half_up("fb", 4).alias("fallback_rate"),
        n("productive").alias("productive"), n("neutral").alias("neutral"), n("waste").alias("waste"))


def top_mismatches(joined: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), F.col("start_time").desc(),
                                              F.col("event_id").desc())
    m = joined.where(F.col("predicted_class") != F.col("event_class"))
    return (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "event_id", F.col("predicted_class").alias("predicted"),
                    F.col("event_class").alias("heuristic"), round_half_up("confidence", 3).alias("confidence"),
                    F.substring("text_input", 1, 120).alias("text")))


def embed_texts(df: DataFrame, encoder: Callable[[list[str]], np.ndarray] | None = None, text: str = "text",
                out: str = "embedding", dim: int = C.HASH_DIM) -> DataFrame:
    """Unit vectors of ``text`` from a caller-supplied batch encoder.

    The encoder maps a list of strings to an (n, d) array. When it is missing
    or fails on any batch, the whole table gets the hash embedding instead, so
    vectors from the two spaces never mix. Only distinct texts are sent to
    Python, in Arrow batches.
    """
    def encode(batches):
        for pdf in batches:
            texts = pdf[text].fillna("").tolist()
            try:
                m = np.asarray(encoder(texts), dtype=float).reshape(len(texts), -1)
                norms = np.linalg.norm(m, axis=1, keepdims=True)
                found = list(np.divide(m, norms, out=np.zeros_like(m), where=norms > 0))
            except Exception:
                found = [None] * len(texts)
            yield pd.DataFrame({text: pdf[text], out: found})

    if encoder is not None:
        vectors = checkpointed(df.select(text).distinct().mapInPandas(
            encode, schema=f"{text} string, {out} array<double>"))
        if vectors.where(F.col(out).isNull()).isEmpty():
            return df.join(vectors, text, "left").withColumn("used_hash_fallback", F.lit(False))
    return with_hash_embedding(df, text, out, dim).withColumn("used_hash_fallback", F.lit(True))
