"""Validation of posted bodies, one rule at a time.  All bodies are made up
for the test, including the truncated and mistyped ones."""

from __future__ import annotations

import json
from datetime import datetime


from focuslens.sources.ingest import validate_decision_bodies, validate_event_bodies

AS_OF = datetime(2024, 3, 31, 18, 0)

EVENT_CASES = [
    ('{"event_type": "Guitar", "duration_minutes": 12, "metadata": {"classification": "Neutral", "room": 4}}',
     ("Guitar", AS_OF, 12, None, {"classification": "Neutral", "room": 4})),
    ('{"event_type": 123, "duration_minutes": "45"}', ("123", AS_OF, 45, None, {})),
    ('{"event_type": "  Study  ", "duration_minutes": 45.0, "start_time": "2024-01-01T00:09:44+05:30"}',
     ("Study", datetime(2023, 12, 31, 18, 39, 44), 45, None, {})),
    ('{"event_type": "x", "duration_minutes": 3, "start_time": "2024-01-01T01:09:17"}',
     ("x", datetime(2023, 12, 31, 19, 39, 17), 3, None, {})),
    ('{"event_type": "x", "duration_minutes": 3, "start_time": "2023-12-31T20:03:26Z", "focus_score": "6"}',
     ("x", datetime(2023, 12, 31, 20, 3, 26), 3, 6, {})),
    ('{"event_type": "x", "duration_minutes": 3, "start_time": "2024-01-01T00:09:44.123456+05:30", '
     '"focus_score": null, "extra": 1}', ("x", datetime(2023, 12, 31, 18, 39, 44, 123456), 3, None, {})),
    ('{"event_type": "x", "duration_minutes": -5, "focus_score": 99}', ("x", AS_OF, -5, 99, {})),
    ('{"event_type": "\\u00e9t\\u00e9", "duration_minutes": 1, "metadata": {"a": [1, {"b": null}]}}',
     ("été", AS_OF, 1, None, {"a": [1, {"b": None}]})),
    ('{"event_type": "first", "duration_minutes": 3, "event_type": "last"}', ("last", AS_OF, 3, None, {})),
]

REJECTED = [
    '{"event_type": "x", "duration_minutes": 1e2}',                 # not written as an integer
    '{"event_type": "x", "duration_minutes": 3}] junk',             # text after the object
    '{"event_type": "x", "duration_minutes": 3}, {"a": 1}',
    '{"event_type": "Guitar", "focus_score": 5}',                   # no duration
    '{"event_type": "x", "duration_minutes": 26.5}',                # fractional
    '{"event_type": "x", "duration_minutes": "abc"}',
    '{"event_type": "x", "duration_minutes": null}',
    '{"event_type": "x", "duration_minutes": 3, "start_time": "yesterday"}',
    '{"event_type": "x", "duration_minutes": 3, "start_time": null}',
    '{"event_type": "x", "duration_minutes": 3, "metadata": ["a"]}',
    '{"event_type": "x", "duration_minutes": 3, "metadata": null}',
    '{"event_type": "x", "duration_minutes": 3, "metadata": "plain text"}',
    '{"event_type": "x", "duration_minutes": 3, "focus_score": "high"}',
    '{"event_type": "   ", "duration_minutes": 3}',
    '{"event_type": "", "duration_minutes": 3}',
    '{"duration_minutes": 3}',
    '{"event_type": null, "duration_minutes": 3}',
    '{"event_type": "' + "x" * 101 + '", "duration_minutes": 3}',
    '{"event_type": "x", "duration_min',                            # truncated
    '[1, 2]',
    '"just text"',
    '',
]


def test_event_bodies(spark):
    bodies = [b for b, _ in EVENT_CASES] + REJECTED
    df = spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "payload_id long, user_id long, body string")
    got = {r.payload_id: r for r in validate_event_bodies(df, AS_OF).collect()}
    for i, (_, (etype, start, dur, focus, meta)) in enumerate(EVENT_CASES):
        r = got[i]
        assert r.reason is None, (i, r.reason)
        assert (r.event_type, r.start_time, r.duration_minutes, r.focus_score) == (etype, start, dur, focus), i
        assert json.loads(r.metadata) == meta
    for j in range(len(EVENT_CASES), len(bodies)):
        assert got[j].reason is not None, bodies[j]
    assert got[len(EVENT_CASES) + 17].reason == "event_type longer than 100 characters"


DECISION_CASES = [
    ('{"action": " short_break ", "reward": "0.41", "accepted": false}',
     ("short_break", {}, 0.0, 0.41, False, "")),
    ('{"action": 5, "notes": "hi\\n"}', ("5", {}, 0.0, None, True, "hi\n")),
    ('{"action": "Block", "context": {"k": 1}, "predicted_uplift": 2, "reward": null, "notes": "  "}',
     ("Block", {"k": 1}, 2.0, None, True, "  ")),
    ('{"action": "a", "context": null, "predicted_uplift": "1e-3"}', ("a", {}, 0.001, None, True, "")),
]

DECISION_REJECTED = [
    '{"action": null}', '{"reward": 1}', '{"action": "   "}', '{"action": "a", "context": "str"}',
    '{"action": "a", "reward": "abc"}', '{"action": "a", "accepted": "false"}', '{"action": "a", "accepted": 0}',
    '{"action": "a", "notes": 5}', '{"action": "a", "predicted_uplift": null}', '{"action": "a", "predicted_uplift": "NaN"}',
    '{"action": "a", "context": [1]}', '{"action": "a"',
]


def test_decision_bodies(spark):
    bodies = [b for b, _ in DECISION_CASES] + DECISION_REJECTED
    df = spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "post_id long, user_id long, body string")
    got = {r.post_id: r for r in validate_decision_bodies(df).collect()}
    for i, (_, (action, context, uplift, reward, accepted, notes)) in enumerate(DECISION_CASES):
        r = got[i]
        assert r.reason is None, (i, r.reason)
        assert (r.action, r.predicted_uplift, r.reward, r.accepted, r.notes) == (action, uplift, reward, accepted, notes)
        assert json.loads(r.context) == context
    for j in range(len(DECISION_CASES), len(bodies)):
        assert got[j].reason is not None, bodies[j]


def test_whole_bodies_and_bare_dates(spark):
    """Bodies made up for the test: text after the object refuses it, a date alone is a start time."""
    start = '{"event_type": "a", "duration_minutes": 5, "start_time": "2024-02-03"}'
    bodies = [start, start + " x", start + "," + start, "", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    got = {r.payload_id: r for r in validate_event_bodies(df, AS_OF).collect()}
    assert [i for i in got if got[i].reason is None] == [0]
    assert got[0].start_time == datetime(2024, 2, 2, 18, 30)
