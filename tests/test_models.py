"""Worked examples and brute-force checks of the forecasting, bandit,
prototype and clustering operators on rows built here."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from focuslens.functions.vectors import with_normalized
from focuslens.operators import decisions as B
from focuslens.operators import features as FT
from focuslens.operators import representation as R

AS_OF = datetime(2024, 3, 31, 18, 0)


def test_quantile_example(spark):
    # Scores 1, 2, 4, 7, 10 at one hour → 1.4, 4.0, 8.8 with confidence 0.7.
    rows = [(i, 1, datetime(2024, 3, 30, 4, 0) + timedelta(minutes=i), s, 3) for i, s in enumerate([1, 2, 4, 7, 10])]
    f = spark.createDataFrame(rows, "event_id long, user_id long, start_time timestamp_ntz, focus_score int, hour int")
    out = {r.step: r for r in FT.quantile_forecast(f, AS_OF, "Asia/Kolkata").collect()}
    assert len(out) == 24
    hit = [r for r in out.values() if r.hour == 3]
    assert len(hit) == 1 and (hit[0].p10, hit[0].p50, hit[0].p90, hit[0].confidence) == (1.4, 4.0, 8.8, 0.7)
    other = out[1]
    assert other.hour == 0 and other.support == 0 and other.p50 == 4.0 and other.confidence == 0.45
    assert out[1].ts_local == datetime(2024, 4, 1, 0, 30)


def test_approx_quantiles_within_rank_error(spark):
    vals = list(range(1, 11)) * 30
    rows = [(i, 1, None, v, 5) for i, v in enumerate(vals)]
    f = spark.createDataFrame(rows, "event_id long, user_id long, start_time timestamp_ntz, focus_score int, hour int")
    r = [x for x in FT.approx_quantile_forecast(f, AS_OF).collect() if x.hour == 5][0]
    n = len(vals)
    for p, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
        assert v in vals
        assert sum(x < v for x in vals) <= p * n + 0.01 * n
        assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_uplift_example(spark):
    # Four rewards of 1 for a and four of 0 for b → baseline 0.5, +50, -50, confidence 0.42.
    logs = spark.createDataFrame(
        [(i, 1, "a" if i < 4 else "b", 1.0 if i < 4 else 0.0, datetime(2024, 3, 1) + timedelta(hours=i))
         for i in range(8)], "log_id long, user_id long, action string, reward double, created_at timestamp_ntz")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    out = B.estimate_uplift(B.action_space(users, logs), B.ranked_logs(logs), users).collect()
    u1 = {r.action: r for r in out if r.user_id == 1}
    assert u1["a"].uplift_pct == 50.0 and u1["b"].uplift_pct == -50.0 and u1["a"].confidence == 0.42
    assert u1["a"].baseline_reward == 0.5 and u1["short_break"].uplift_pct == 0.0 and u1["a"].rank == 1
    u2 = [r for r in out if r.user_id == 2]
    assert len(u2) == 1 and u2[0].status == "insufficient_data" and u2[0].action is None


def test_recommend_example(spark):
    # No events and no logs at local hour 10 → start_deep_work 0.5 (6.0), then short_break 0.25 (3.0).
    users = spark.createDataFrame([(1,)], "user_id long")
    logs = spark.createDataFrame([], "log_id long, user_id long, action string, reward double, created_at timestamp_ntz")
    ctx = spark.createDataFrame([(1, 10, 0, 0, 0, None, "insufficient_data")],
                                "user_id long, hour int, productive_minutes long, waste_minutes long, "
                                "neutral_minutes long, avg_focus double, regime string")
    actions = B.action_space(users, logs)
    out = B.recommend_actions(actions, B.action_prior(actions, ctx), B.ranked_logs(logs),
                              users).orderBy("rank").collect()
    assert [(r.action, r.score, r.predicted_uplift_pct) for r in out] == [("start_deep_work", 0.5, 6.0),
                                                                         ("short_break", 0.25, 3.0)]


def test_prototype_softmax_example(spark):
    # Dot products (1, 0, 0) → Productive with 0.5761; (0, 0, 0) → keyword fallback.
    e = [1.0] + [0.0] * 63
    v = spark.createDataFrame([(1, 1, None, "x", e), (2, 1, None, "netflix night", [0.0] * 64)],
                              "event_id long, user_id long, start_time timestamp_ntz, text string, vec array<double>")
    protos = spark.createDataFrame([(1, "Productive", e), (1, "Neutral", [0.0] * 64), (1, "Waste", [0.0] * 64)],
                                   "user_id long, class string, prototype array<double>")
    out = {r.event_id: r for r in R.prototype_classify(v, protos).collect()}
    assert out[1].predicted_class == "Productive" and round(out[1].raw_confidence, 4) == 0.5761
    assert out[2].used_fallback and out[2].predicted_class == "Waste" and out[2].raw_confidence == 0.55


def brute_kmeans(x, k=3, steps=8):
    c = x[: min(k, len(x))].copy()
    labels = None
    for _ in range(steps):
        d = np.round(x @ c.T, 9)
        labels = d.argmax(axis=1)
        for j in range(len(c)):
            m = x[labels == j]
            if len(m):
                s = m.mean(axis=0)
                n = np.linalg.norm(s)
                c[j] = s / n if n > 0 else s
    return labels


def test_spherical_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, expect = [], {}
    for user, n in ((1, 40), (2, 2), (3, 25)):
        x = rng.normal(size=(n, 6))
        x[5 % n] = x[0]  # a repeated vector
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        labels = brute_kmeans(x)
        for i in range(n):
            eid = user * 1000 + i
            rows.append((eid, user, datetime(2024, 3, 1) + timedelta(minutes=i), x[i].tolist()))
            expect[eid] = int(labels[i])
    df = spark.createDataFrame(rows, "event_id long, user_id long, start_time timestamp_ntz, vec array<double>")
    got = {r.event_id: r.cluster_id for r in R.spherical_kmeans(df).collect()}
    assert got == expect


def test_normalize_keeps_zero(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    got = [r.n for r in with_normalized(df, "v", "n").collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0]]
