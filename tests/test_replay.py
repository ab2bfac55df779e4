"""Replays equal separate runs of the queries that they replay."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from focuslens.functions.core import ts_lit
from focuslens.operators import decisions as B
from focuslens.operators import regime as RG
from focuslens.operators.replay import followed_rewards, judged_logs
from focuslens.plans import catalog as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_separate_runs(spark, tables, folder):
    root = str(tables / folder)
    logs, ev, users = Q._logs(spark, root), Q._ev(spark, root), Q._users(spark, root)
    judged = judged_logs(logs, ev, users, window=20)
    rows = judged.collect()
    assert len(rows) == logs.where(F.col("reward").isNotNull()).join(users, "user_id", "left_semi").count()
    times = {r.log_id: r.created_at for r in logs.collect()}
    busy = [r for r in rows if r.user_id == 100001]
    for row in random.Random(1).sample(rows, 3) + busy[-2:]:
        at, user = times[row.log_id], users.where(F.col("user_id") == row.user_id)
        before = (F.col("created_at") < ts_lit(at)) | ((F.col("created_at") == ts_lit(at)) & (F.col("log_id") < row.log_id))
        known, own = logs.where(before & (F.col("user_id") == row.user_id)), ev.where(F.col("user_id") == row.user_id)
        actions = B.action_space(user, known)
        context = B.recent_context(own, user, RG.detect_regime(own, user, at), at)
        want = B.recommend_actions(actions, B.action_prior(actions, context), B.ranked_logs(known, recent=20), user)
        want = [r.action for r in want.orderBy("rank").collect()]
        assert (row.recommended, row.followed) == (want, row.action in want), row
    per_user = {r.user_id: r for r in followed_rewards(judged, users).collect()}
    assert len(per_user) == users.count() and sum(r.judged for r in per_user.values()) == len(rows)
    assert sum(r.followed for r in per_user.values()) == sum(r.followed for r in rows)
