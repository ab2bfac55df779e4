"""The dashboard document agrees with the queries it is assembled from."""

from __future__ import annotations

import json


from focuslens.plans import catalog as Q


def test_dashboard_equals_its_parts(spark, tables):
    root = str(tables / "sf0.01")
    doc = {r.user_id: r for r in Q.user_dashboard(spark, root).collect()}
    users = {r.user_id for r in Q._users(spark, root).collect()}
    assert set(doc) == users
    today = {r.user_id: r.deep_work_minutes for r in Q.deep_work_today(spark, root).collect()}
    streak = {r.user_id: r.streak_days for r in Q.deep_work_streak(spark, root).collect()}
    shares = {r.user_id: r for r in Q.week_shares(spark, root).collect()}
    risk = {r.user_id: r.status for r in Q.anomaly_risk(spark, root).collect()}
    top = {}
    for r in Q.top_activities(spark, root).collect():
        top.setdefault(r.user_id, []).append((r.rank, r.label))
    for u, row in doc.items():
        assert row.deep_work_minutes == today[u] and row.streak_days == streak[u]
        assert row.total_minutes == shares[u].total_minutes and row.waste_pct == shares[u].waste_pct
        assert row.risk.status == risk[u]
        assert [(a.rank, a.label) for a in (row.top_activities or [])] == sorted(top.get(u, []))
        assert len(row.heatmap) == 7 and all(len(d) == 24 for d in row.heatmap)
        assert len(row.weekly_trend) == 7
        parsed = json.loads(row.document)
        assert parsed["streak_days"] == streak[u]
        assert row.insights, u
