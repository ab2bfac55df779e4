"""Upkeep of the tables. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from focuslens.operators import upkeep
from focuslens.operators.graph import leverage_recommendations, node_scores
from focuslens.operators.upkeep import distinct_events, user_records, write_user_files
from focuslens.plans import jobs as J

EVENTS = ("event_id long, user_id long, event_type string, start_time timestamp_ntz, duration_minutes int, "
          "focus_score int, metadata string")
T = datetime(2024, 1, 1, 10)


def snapshot(spark, base, name):
    return spark.read.parquet(f"{base}/{name}").drop("snapshot")


def test_resent_events_go_with_their_embeddings(spark, tmp_path):
    rows = [(9, 1, "Study", T, 5, None, "{}"), (3, 1, "Study", T, 5, None, "{}"), (4, 1, "Study", T, 5, None, "{}"),
            (5, 1, "study", T, 5, None, "{}"), (6, 2, "Study", T, 5, None, "{}"), (7, 1, "Study", T, 5, 0, "{}"),
            (8, 1, "Study", T, 5, None, "{ }"), (1, 1, None, T, 5, 7, None), (2, 1, None, T, 5, 7, None)]
    ev = spark.createDataFrame(rows, EVENTS)
    vectors = spark.createDataFrame([(i, i % 3) for i in (1, 2, 2, 3, 9, 77)], "event_id long, cluster_id int")
    base = str(tmp_path)
    got = J.remove_resent_events(ev, vectors, base)
    assert {(r.event_id, r.copies_removed) for r in got.collect()} == {(3, 2), (5, 0), (6, 0), (7, 0), (8, 0), (1, 1)}
    table = snapshot(spark, base, "activity_events")
    assert sorted(map(str, table.collect())) == sorted(map(str, ev.where("event_id not in (2, 4, 9)").collect()))
    assert sorted(snapshot(spark, base, "activity_embeddings").collect()) == [(1, 1), (3, 0), (77, 2)]
    assert sorted(snapshot(spark, base, "removed_events").collect()) == [(2, 1), (4, 3), (9, 3)]
    again = distinct_events(table)
    assert again.count() == 6 and again.where("copies_removed > 0").isEmpty()


def test_records_keep_every_value(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    notes = spark.createDataFrame([(1, 5, None, nan, [1.5, None, -inf], T, date(2024, 2, 29), '{"a": "\\n"}', True),
                                   (2, 6, "é\n", inf, [], T.replace(microsecond=7), None, "", None)],
                                  "note_id int, user_id long, text string, x double, xs array<double>, at timestamp_ntz, "
                                  "day date, json string, ok boolean")
    samples = spark.createDataFrame([(3, 5), (3, 5), (4, 5)], "sample_id long, user_id long")
    records = user_records({"notes": notes, "focus_samples": samples})
    got = {(r.section, r.record_id): (r.user_id, json.loads(r.record)) for r in records.collect()}
    assert got == {
        ("notes", 1): (5, {"note_id": 1, "user_id": 5, "text": None, "x": "NaN", "xs": [1.5, None, "-Infinity"],
                           "at": "2024-01-01T10:00:00.000000Z", "day": "2024-02-29", "json": '{"a": "\\n"}', "ok": True}),
        ("notes", 2): (6, {"note_id": 2, "user_id": 6, "text": "é\n", "x": "Infinity", "xs": [],
                           "at": "2024-01-01T10:00:00.000007Z", "day": None, "json": "", "ok": None}),
        ("focus_samples", 3): (5, {"sample_id": 3, "user_id": 5}), ("focus_samples", 4): (5, {"sample_id": 4, "user_id": 5})}
    path = f"{tmp_path}/users"
    write_user_files(records, path)
    for user, count in ((5, 3), (6, 1)):
        folder = f"{path}/user_id={user}"
        lines = [json.loads(x) for f in os.listdir(folder) if f.startswith("part-") for x in open(f"{folder}/{f}", encoding="utf-8")]
        assert len(lines) == count
        assert all(got[x["section"], x["record_id"]] == (user, x["record"]) for x in lines)


def test_export_is_compressed_and_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "ROWS_PER_TASK", 30)
    titles = ['x","record":{}}', "a\u2028b\r\nc\u0085", None, ""]
    samples = [(i, 1 if i < 100 else i, titles[i % 4]) for i in range(120)]
    tables = {"profiles": spark.createDataFrame([(1, "ann"), (500, None)], "user_id long, handle string"),
              "focus_samples": spark.createDataFrame(samples + samples[:50], "sample_id long, user_id long, window_title string")}
    records = J.export_user_data(tables, str(tmp_path))
    got = sorted((r.section, r.record_id, r.user_id, str(json.loads(r.record))) for r in records.collect())
    want = [("focus_samples", i, u, str({"sample_id": i, "user_id": u, "window_title": t})) for i, u, t in samples]
    assert got == want + [("profiles", u, u, str({"user_id": u, "handle": h})) for u, h in ((1, "ann"), (500, None))]
    files = {u: [f for f in os.listdir(f"{tmp_path}/users/user_id={u}") if f.startswith("part-")] for u in (1, 110, 500)}
    assert all(f.endswith(".gz") for found in files.values() for f in found)
    assert len(files[1]) > 1 and len(files[110]) == len(files[500]) == 1


def test_users_without_a_graph_are_told(spark):
    edges = spark.createDataFrame([(1, "a", "b", 2.0)], "user_id long, source_label string, target_label string, weight double")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = {(r.user_id, r.status, r.anchor, str(r.targets), r.target_count)
           for r in leverage_recommendations(edges, node_scores(edges), users).collect()}
    assert got == {(1, "ok", "a", "['b']", 1), (1, "ok", "b", "[]", 0), (2, "no_graph", None, "None", None)}


@pytest.mark.parametrize("job, report", [("graph", "graph_status"), ("embeddings", "representation_summary")])
def test_jobs_write_their_reports(spark, tables, tmp_path, job, report):
    from focuslens.plans import catalog as Q
    run = {"graph": Q.rebuild_influence_graph, "embeddings": Q.refresh_embeddings}[job]
    run(spark, str(tables / "sf0.001"), out_base=str(tmp_path))
    rows = snapshot(spark, str(tmp_path), report)
    assert rows.select("user_id").distinct().count() == rows.count() > 0
    assert rows.where(F.col("status") == "ok").count() > 0
