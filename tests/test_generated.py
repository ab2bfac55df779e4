"""Generated strings (keywords, separators, padding, case and non-Latin
text) checked against a plain-Python statement of the rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from focuslens import config as C
from focuslens.operators import events as E
from focuslens.operators import sessions as S

PIECES = ["Visual Studio Code", "VIM", "LeetCode", "notes.PDF", "YouTube", "tutorial", "Netflix", "x.com",
          "dropbox.com", "anatomy", " - ", "-", "  ", " ", "\t", "Mail", "é", "日本", "🙂", "deep work",
          "Study", "algorithm", "waste", "neetcode", ""]

titles = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)


def py_strip(s):
    return s.strip()


def py_app(title):
    if " - " in title:
        return py_strip(title.split(" - ")[-1])
    return py_strip(title) or "Unknown"


def py_type(title):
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


def py_class(event_type, metadata):
    try:
        m = json.loads(metadata)
    except ValueError:
        m = {}
    m = m if isinstance(m, dict) else {}
    c = m.get("classification")
    c = "" if c is None else str(c).strip().lower()
    if c in ("productive", "waste", "neutral"):
        return c.capitalize()
    t = event_type.lower()
    if any(w in t for w in C.CLASS_PRODUCTIVE_TOKENS):
        return "Productive"
    if "waste" in t:
        return "Waste"
    return "Neutral"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(titles, min_size=1, max_size=40, unique=True))
def test_titles_match_python_rules(spark, batch):
    df = spark.createDataFrame([(1, i, None, t) for i, t in enumerate(batch)],
                               "user_id long, sample_id long, ts timestamp_ntz, window_title string")
    apps = {r.window_title: r.app for r in S.title_apps(df).collect()}
    assert apps == {t: py_app(t) for t in batch}
    cats = {r.window_title: r.event_type for r in S.categorize_titles(df).collect()}
    assert cats == {t: py_type(t) for t in batch if t != ""}


CLASSES = ["productive", " Waste ", "NEUTRAL", "other", "", None, 7]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(titles, st.sampled_from(CLASSES), st.booleans()), min_size=1, max_size=40))
def test_classes_match_python_rules(spark, batch):
    from datetime import datetime
    rows = []
    for i, (etype, cls, as_object) in enumerate(batch):
        meta = json.dumps({"classification": cls}) if as_object else json.dumps([cls])
        rows.append((i, 1, etype, datetime(2024, 3, 1), 5, None, meta))
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_type string, start_time timestamp_ntz, "
                                     "duration_minutes int, focus_score int, metadata string")
    got = {r.event_id: r["class"] for r in E.classify_event(df).collect()}
    assert got == {i: py_class(r[2], r[6]) for i, r in enumerate(rows)}
