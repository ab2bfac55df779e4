"""Properties that hold for any input: results do not depend on row order,
partitioning or other users' rows, and invariants of the outputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from focuslens.operators import features as FT
from focuslens.operators import graph as G
from focuslens.operators import regime as RG
from focuslens.operators.sessions import sessionize
from focuslens.plans import catalog as Q
from focuslens.sources.tables import lookback, read_table

from tests.test_models import AS_OF


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_ignore_row_order_and_partitioning(spark, tables):
    samples = read_table(spark, str(tables / "odd"), "focus_samples")
    base = rows(sessionize(samples))
    shuffled = samples.repartition(11).orderBy(F.rand(seed=5))
    assert rows(sessionize(shuffled)) == base


def test_features_ignore_shuffle_partitions(spark, tables):
    ev = read_table(spark, str(tables / "sf0.01"), "activity_events")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(FT.feature_frame(ev, AS_OF))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows(FT.feature_frame(ev.repartition(9), AS_OF))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_regime_ignores_other_users(spark, tables):
    root = str(tables / "sf0.01")
    ev, users = read_table(spark, root, "activity_events"), Q._users(spark, root)
    some = users.orderBy("user_id").limit(5)
    full = RG.detect_regime(ev, users, AS_OF).join(some, "user_id", "left_semi")
    alone = RG.detect_regime(ev.join(some, "user_id", "left_semi"), some, AS_OF)
    assert rows(full) == rows(alone)


def test_quantiles_are_ordered(spark, tables):
    for r in Q.quantile_forecast(spark, str(tables / "odd")).collect():
        assert r.p10 <= r.p50 <= r.p90


def test_edge_counts_sum_to_events_minus_one(spark, tables):
    root = str(tables / "odd")
    ev = read_table(spark, root, "activity_events")
    counts = {r.user_id: r.n for r in lookback(ev, AS_OF, days=60).groupBy("user_id")
              .agg(F.count("*").alias("n")).collect()}
    sums = {r.user_id: r.s for r in G.influence_edges(G.transitions(ev, AS_OF)).groupBy("user_id")
            .agg(F.sum("transition_count").alias("s")).collect()}
    for user, n in counts.items():
        assert sums.get(user, 0) == n - 1


def test_hash_vectors_have_unit_or_zero_norm(spark, tables):
    for r in Q.hash_embed(spark, str(tables / "odd")).collect():
        n = float(np.linalg.norm(r.embedding))
        assert abs(n - 1.0) < 1e-9 or n == 0.0


def test_salted_edge_ranking_equals_plain_ranking(spark, tables):
    from pyspark.sql import Window
    edges = read_table(spark, str(tables / "sf0.01"), "influence_edges")
    w = Window.partitionBy("user_id").orderBy(F.col("weight").desc(), "source_label", "target_label")
    for k in (3, 50, 700):
        got = rows(G.scored_edges(edges, k).select("user_id", "source_label", "target_label"))
        want = rows(edges.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
                    .select("user_id", "source_label", "target_label"))
        assert got == want, k


def test_timelines_do_not_depend_on_bucket_width(spark, tables):
    root = str(tables / "odd")
    ev = read_table(spark, root, "activity_events")
    samples = read_table(spark, root, "focus_samples")
    assert rows(FT.feature_frame(ev, AS_OF, bucket_minutes=7)) == rows(FT.feature_frame(ev, AS_OF))
    assert rows(G.transitions(ev, AS_OF, bucket_minutes=1440)) == rows(G.transitions(ev, AS_OF))
    assert rows(sessionize(samples, bucket_minutes=5)) == rows(sessionize(samples))
