"""Hand-built cases for the classification, label, text and hash rules,
including odd rows (null and non-object metadata, padded and empty values)."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from focuslens.operators import events as E
from focuslens.operators import sessions as S

EVENT_SCHEMA = ("event_id long, user_id long, event_type string, start_time timestamp_ntz, "
                "duration_minutes int, focus_score int, metadata string")


def events(spark, rows):
    from datetime import datetime
    full = [(i + 1, 1, t, datetime(2024, 3, 31, 10, 0), 10, None, m) for i, (t, m) in enumerate(rows)]
    return spark.createDataFrame(full, EVENT_SCHEMA)


# Event types, metadata and titles below are made up for the test.
CLASS_CASES = [
    # A known classification wins over the type, whatever its case and white space.
    ("algorithm drills", '{"classification": "waste"}', "Waste"),
    ("wasted hours", '{"classification": "\\tPRODUCTIVE\\n"}', "Productive"),
    ("LeetCode", '{"app": "x", "classification": "neutral"}', "Neutral"),
    # Any other value leaves it to the type.
    ("Study", '{"classification": "productive time"}', "Productive"),
    ("Waste", '{"classification": null}', "Waste"),
    ("tea", '{"classification": 7}', "Neutral"),
    # The type is searched for its words, also inside longer ones; productive ones come first.
    ("predeep workshop", "{}", "Productive"),
    ("understudy rehearsal", '{"note": "waste"}', "Productive"),
    ("zero-waste study", "{}", "Productive"),
    ("NeetCode", "{}", "Productive"),
    ("biowaste", "{}", "Waste"),
    ("deep  work", "{}", "Neutral"),
    ("", "{}", "Neutral"),
    # Metadata that is not an object counts as empty.
    ("logarithms and algorithms", '["waste"]', "Productive"),
    ("tea", '"productive"', "Neutral"),
    ("tea", "null", "Neutral"),
    ("tea", '{"classification": "waste"', "Neutral"),
]


def test_classify_event(spark):
    df = events(spark, [(t, m) for t, m, _ in CLASS_CASES])
    got = {r.event_id: r["class"] for r in E.classify_event(df).collect()}
    assert [got[i + 1] for i in range(len(CLASS_CASES))] == [c for _, _, c in CLASS_CASES]


def test_activity_flags_differ_from_class(spark):
    rows = [("Deep Work", '{"classification": "waste"}'), ("LeetCode Contest", "{}"),
            ("x", '{"classification": " WASTE "}'), ("x", '{"classification": "Productive"}')]
    got = {r.event_id: (r.is_productive, r.is_waste) for r in E.activity_flags(events(spark, rows)).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False), 4: (True, False)}


def test_labels_and_text(spark):
    rows = [("Study", '{"app": " Reader "}'),
            ("Deep Work", '{"raw_title": "  main.py - PyCharm  ", "app": "PyCharm", "context": "Coding"}'),
            ("", '{"raw_title": null}'),
            ("Waste", "[1, 2]")]
    lab = {r.event_id: r for r in E.activity_label(events(spark, rows)).collect()}
    assert lab[1].graph_label == "Study" and lab[1].rollup_app == " Reader "
    assert lab[2].graph_label == "main.py - PyCharm" and lab[2].rollup_label == "  main.py - PyCharm  "
    assert lab[3].graph_label == "Unknown" and lab[3].rollup_label == "Unknown Activity" and lab[3].rollup_app == "Unknown"
    txt = {r.event_id: r.text for r in E.event_text(events(spark, rows)).collect()}
    assert txt[1] == 'Study | Reader | {"app": " Reader "}'
    assert txt[2] == ('Deep Work | main.py - PyCharm | PyCharm | Coding | '
                      '{"raw_title": "  main.py - PyCharm  ", "app": "PyCharm", "context": "Coding"}')
    assert txt[3] == '{"raw_title": null}'
    assert txt[4] == "Waste | [1, 2]"


def test_keyword_fallback(spark):
    rows = [("Reels", "{}"), ("system design prep", "{}"), ("Inbox", "{}"), ("x", '{"app": "Spotify"}')]
    got = {r.event_id: (r["class"], r.confidence) for r in E.keyword_fallback(events(spark, rows)).collect()}
    assert got == {1: ("Waste", 0.55), 2: ("Productive", 0.58), 3: ("Neutral", 0.45), 4: ("Waste", 0.55)}


def brute_hash(text: str, dim: int = 64) -> list[float]:
    v = np.zeros(dim)
    for tok in re.findall(r"[a-z0-9_]+", text.lower()):
        h = hashlib.sha256(tok.encode("utf-8")).digest()
        v[(h[0] + 256 * h[1]) % dim] += 1.0 if h[2] % 2 == 0 else -1.0
    n = np.linalg.norm(v)
    return list(v / n) if n > 0 else list(v)


def test_hash_embed_examples_and_brute_force(spark):
    texts = ["deep", "work", "study", "!!!", "Deep WORK deep", "naïve café_bar 42 x_y", "a - - b", "" ]
    df = events(spark, [(t, "x") for t in texts]).withColumn("metadata", F.lit(""))
    got = {r.event_id: r.embedding for r in E.hash_embed(df).collect()}
    assert got[1][52] == 1.0 and sum(abs(x) for x in got[1]) == 1.0
    assert got[2][0] == 1.0
    assert got[3][12] == -1.0
    assert got[4] == [0.0] * 64
    for i, t in enumerate(texts):
        assert np.allclose(got[i + 1], brute_hash(t), atol=1e-12), t
    from focuslens.functions.vectors import with_hash_embedding
    jvm = {r.event_id: r.v for r in with_hash_embedding(E.with_event_text(df), "text", "v", vectorized=False).collect()}
    for i, t in enumerate(texts):
        assert np.allclose(jvm[i + 1], brute_hash(t), atol=1e-12), t


APP_CASES = [("a - - b", "- b"), ("x - ", ""), ("Calculator", "Calculator"), ("   ", "Unknown"),
             ("Inbox - a@b - Mail ", "Mail"), (" Notes ", "Notes")]


def test_extract_app(spark):
    df = spark.createDataFrame([(1, i, None, t) for i, (t, _) in enumerate(APP_CASES)] + [(1, 99, None, None)],
                               "user_id long, sample_id long, ts timestamp_ntz, window_title string")
    got = {r.window_title: r.app for r in S.title_apps(df).collect()}
    assert got == dict(APP_CASES)


TITLE_CASES = [
    ("main.py - Visual Studio Code", "Deep Work", "IDE", None),
    ("Two Sum - LeetCode - Chrome", "Algorithm Practice", "Browser", None),
    ("dbms_notes.pdf - Reader", "Study", "PDF/Notes", None),
    ("Spark Tutorial - YouTube", "Study", "YouTube", "tutorial"),
    ("Machine Learning course review - YouTube", "Study", "YouTube", "course"),
    ("Anime Clips - YouTube", "Neutral", "YouTube", None),
    ("Netflix - Chrome", "Waste", None, "netflix"),
    ("Anatomy notes", "Deep Work", "IDE", None),
    ("dropbox.com files", "Waste", None, "x.com"),
    ("Movies and games", "Waste", None, "movie"),
    ("   ", "Neutral", None, None),
    ("Calculator", "Neutral", None, None),
]


def test_categorize_titles(spark):
    df = spark.createDataFrame([(1, i, None, t) for i, (t, *_) in enumerate(TITLE_CASES)] + [(1, 98, None, ""),
                                                                                            (1, 99, None, None)],
                               "user_id long, sample_id long, ts timestamp_ntz, window_title string")
    got = {r.window_title: r for r in S.categorize_titles(df).collect()}
    assert set(got) == {t for t, *_ in TITLE_CASES}
    for title, etype, platform, trigger in TITLE_CASES:
        r = got[title]
        assert (r.event_type, r.platform, r.trigger) == (etype, platform, trigger), title
    assert got["Netflix - Chrome"].classification == "Waste" and got["Netflix - Chrome"].app == "Chrome"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hash_embed_whole_table_matches_python(spark, tables, folder):
    from focuslens.plans import catalog as Q
    root = str(tables / folder)
    texts = {r.event_id: r.text for r in Q.event_text(spark, root).collect()}
    got = {r.event_id: r.embedding for r in Q.hash_embed(spark, root).collect()}
    assert set(got) == set(texts)
    for eid, text in texts.items():
        assert np.allclose(got[eid], brute_hash(text), atol=1e-12), (eid, text)


def test_rollup_labels_come_from_strings_only(spark):
    """Metadata made up for the test."""
    from focuslens.operators.events import activity_label
    rows = [(1, 1, "t", '{"raw_title": 42, "app": 7}'), (2, 1, "t", '{"raw_title": "42", "app": "true"}'),
            (3, 1, "t", '{"raw_title": ["a"], "app": {"b": 1}}'), (4, 1, "t", '{"raw_title": "x", "app": null}')]
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_type string, metadata string")
    got = {r.event_id: (r.rollup_label, r.rollup_app) for r in activity_label(df).collect()}
    assert got == {1: ("t", "Unknown"), 2: ("42", "true"), 3: ("t", "Unknown"), 4: ("x", "Unknown")}
