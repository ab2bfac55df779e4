"""Sessionization against a direct re-implementation of the poller loop, on
samples built here: shuffled arrival, redelivered rows, empty and null
titles, runs spanning hour and day boundaries, and two users."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from focuslens.operators import timeline
from focuslens.operators.sessions import label_samples, sessionize
from focuslens.operators.timeline import hour_bucket, with_previous

# Window titles made up for the test.
TITLES = ["main.py - Visual Studio Code", "notes.pdf - Reader", "Netflix - Chrome", "Inbox - Mail", "", None,
          "Two Sum - LeetCode - Chrome", "Lecture 3 course - YouTube", "Anime - YouTube", "   "]


def make_samples(seed=7, n=600):
    rnd = random.Random(seed)
    rows, sid = [], 0
    for user in (1, 2):
        t = datetime(2024, 3, 1, 22, 50)
        title = rnd.choice(TITLES)
        for _ in range(n):
            t += timedelta(seconds=rnd.choice([55, 60, 61, 65, 3600 * 3]))
            if rnd.random() < 0.25:
                title = rnd.choice(TITLES)
            sid += 1
            rows.append((sid, user, t, title))
    rows += rnd.sample(rows, 15)  # redelivered copies
    rnd.shuffle(rows)
    return rows


def brute(rows, min_samples=2):
    from focuslens import config as C
    seen = {}
    for r in rows:
        seen[r[0]] = r
    by_user = {}
    for sid, user, ts, title in seen.values():
        by_user.setdefault(user, []).append((ts, sid, title))

    def etype(title):
        if not title:
            return None
        t = title.lower()
        if any(w in t for w in C.EDITOR_WORDS):
            return "Deep Work"
        if any(w in t for w in C.ALGORITHM_SITE_WORDS):
            return "Algorithm Practice"
        if any(w in t for w in C.STUDY_DOC_WORDS):
            return "Study"
        if "youtube" in t and any(w in t for w in C.LEARNING_WORDS):
            return "Study"
        if "youtube" in t:
            return "Neutral"
        if any(w in t for w in C.WASTE_WORDS):
            return "Waste"
        return "Neutral"

    out = set()
    for user, samples in by_user.items():
        samples.sort()
        cur, start, first_title, count = None, None, None, 0
        for ts, sid, title in samples:
            a = etype(title)
            if count and a is not None and a == cur:
                count += 1
                continue
            if count and cur is not None and count >= min_samples:
                out.add((user, cur, start, ts, count, first_title))
            cur, start, first_title, count = a, ts, title, 1
    return out


def test_sessionize_matches_poller_loop(spark):
    rows = make_samples()
    df = spark.createDataFrame(rows, "sample_id long, user_id long, ts timestamp_ntz, window_title string")
    got = {(r.user_id, r.event_type, r.start_time, r.emitted_at, r.duration_minutes,
            json.loads(r.metadata)["raw_title"]) for r in sessionize(df.repartition(5)).collect()}
    assert got == brute(rows)
    assert got


def test_more_samples_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 50)
    rows = make_samples(seed=8)
    df = spark.createDataFrame(rows, "sample_id long, user_id long, ts timestamp_ntz, window_title string")
    assert label_samples(df).rdd.getNumPartitions() == len(rows) // 50 + 1
    got = {(r.user_id, r.event_type, r.start_time, r.emitted_at, r.duration_minutes,
            json.loads(r.metadata)["raw_title"]) for r in sessionize(df).collect()}
    assert got == brute(rows)


def test_previous_row_crosses_bucket_edges(spark):
    base = datetime(2024, 1, 1, 0, 0)
    rows = [(1, i, base + timedelta(minutes=37 * i)) for i in range(40)] + [(2, 100, base)]
    df = spark.createDataFrame(rows, "user_id long, event_id long, start_time timestamp_ntz")
    out = with_previous(df, ["user_id"], ["start_time", "event_id"], ["event_id"], hour_bucket("start_time"))
    got = {r.event_id: (r.prev.event_id if r.prev else None) for r in out.collect()}
    assert got[0] is None and got[100] is None
    assert all(got[i] == i - 1 for i in range(1, 40))
