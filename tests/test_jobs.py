"""Jobs and sinks: reruns, snapshots, replays and streams."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from focuslens.operators import regime as RG
from focuslens.operators.sessions import sessionize
from focuslens.plans import catalog as Q
from focuslens.plans import jobs as J
from focuslens.sources.tables import read_table

AS_OF = datetime(2024, 3, 31, 18, 0)


def scratch():
    return tempfile.mkdtemp(prefix="focuslens-test-")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_regime_snapshot_rerun_is_stable(spark, tables):
    root = str(tables / "sf0.01")
    first = Q.regime_snapshot_job(spark, root, out_base=scratch())
    keys = first.select("user_id", "snapshot_date").distinct().count()
    assert keys == first.count()
    ev, users = read_table(spark, root, "activity_events"), Q._users(spark, root)
    second = J.regime_snapshot_job(ev, users, first, AS_OF, scratch())
    cols = first.columns
    assert rows(first, *cols) == rows(second, *cols)
    old = read_table(spark, root, "regime_snapshots")
    assert first.count() == old.count() + first.where(F.col("created_at") == F.lit(AS_OF)).count()


def test_backfill_equals_detect_on_each_day(spark, tables):
    root = str(tables / "sf0.01")
    ev, users = read_table(spark, root, "activity_events"), Q._users(spark, root)
    days = [datetime(2024, 2, 20, 18), datetime(2024, 2, 21, 18), datetime(2024, 2, 22, 18)]
    back = RG.backfill_daily_regimes(ev, users, days[0], days[-1])
    for d in days:
        one = RG.detect_regime(ev, users, d)
        got = back.where(F.col("as_of_date") == F.lit(d.date())).drop("as_of_date")
        assert rows(got, *one.columns) == rows(one, *one.columns)


def test_graph_rebuild_keeps_users_without_data(spark, tables):
    root = str(tables / "sf0.01")
    ev = read_table(spark, root, "activity_events")
    old = read_table(spark, root, "influence_edges")
    table, status = J.rebuild_influence_graph(ev, old, AS_OF, scratch())
    assert table.select("edge_id").distinct().count() == table.count()
    short = [r.user_id for r in status.where(F.col("status") == "insufficient_data").collect()]
    for u in short:
        assert rows(table.where(F.col("user_id") == u), "edge_id", "weight") == \
            rows(old.where(F.col("user_id") == u), "edge_id", "weight")
    built = Q.build_influence_edges(spark, root)
    ok = status.where(F.col("status") == "ok").select("user_id")
    cols = ["user_id", "source_label", "target_label", "weight", "transition_count"]
    assert rows(table.join(ok, "user_id", "left_semi"), *cols) == rows(built, *cols)


def test_refresh_embeddings_rerun_is_stable(spark, tables):
    root = str(tables / "sf0.001")
    ev, users = read_table(spark, root, "activity_events"), Q._users(spark, root)
    old = read_table(spark, root, "activity_embeddings")
    first, summary = J.refresh_embeddings(ev, old, users, AS_OF, scratch())
    second, _ = J.refresh_embeddings(ev, first, users, AS_OF, scratch())
    cols = [c for c in first.columns if c != "embedding"]
    assert rows(first, *cols) == rows(second, *cols)
    assert first.select("event_id").distinct().count() == first.count()
    processed = sum(r.processed for r in summary.collect())
    assert first.where(F.col("updated_at") == F.lit(AS_OF)).count() == processed


def test_ingest_and_replay_agree(spark, tables):
    root = str(tables / "sf0.01")
    accepted = Q.ingest_event_payloads(spark, root, out_base=scratch())
    base = scratch()
    replay = Q.replay_offline_buffer(spark, root, out_base=base)
    ids = {r.payload_id for r in accepted.collect()}
    assert {r.payload_id for r in replay.where("accepted").collect()} == ids
    payloads = read_table(spark, root, "payloads")
    again = J.replay_buffer(payloads, f"{base}/buffer-next", read_table(spark, root, "activity_events"), AS_OF,
                            scratch(), f"{base}/buffer-third")
    assert again.where("accepted").count() == 0
    before = _lines_in_file_order(f"{base}/buffer-next")
    assert before == _lines_in_file_order(f"{base}/buffer-third") == bodies_rejected(spark, root)
    appended = spark.read.parquet(f"{base}/activity_events")
    assert appended.count() == len(ids) and appended.select("event_id").distinct().count() == len(ids)


def test_appending_twice_repeats_no_id(spark, tables):
    root, base = str(tables / "sf0.001"), scratch()
    for _ in range(2):
        Q.ingest_event_payloads(spark, root, out_base=base)
        Q.ingest_decision_posts(spark, root, out_base=base)
    for table, key in (("activity_events", "event_id"), ("interventions", "log_id")):
        added = spark.read.parquet(f"{base}/{table}")
        old = read_table(spark, root, table)
        assert added.select(key).distinct().count() == added.count() > 0
        assert added.agg(F.min(key)).first()[0] > old.agg(F.max(key)).first()[0]


def test_streams_and_batches_append_without_repeating_ids(spark, tables):
    from focuslens.streaming.ingest import run_ingest_once
    root, base, src = str(tables / "sf0.001"), scratch(), scratch()
    payloads, events = read_table(spark, root, "payloads"), read_table(spark, root, "activity_events")
    for i in range(2):
        payloads.where(F.col("payload_id") % 2 == i).write.parquet(f"{src}/batch={i}")
        run_ingest_once(spark, src, f"{base}/streamed", f"{base}/quarantined", f"{base}/ckpt", AS_OF, glob="*.parquet")
        streamed = spark.read.parquet(f"{base}/streamed")
        J.ingest_event_payloads(payloads, events.select("event_id").union(streamed.select("event_id")), AS_OF, base)
    ids = spark.read.parquet(f"{base}/activity_events").select("event_id").union(streamed.select("event_id"))
    ids = ids.union(events.select("event_id"))
    accepted = payloads.count() - len(bodies_rejected(spark, root))
    assert ids.distinct().count() == ids.count() == events.count() + 3 * accepted


def _lines_in_file_order(folder):
    """Buffer lines as a reader of the part files in name order sees them."""
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    return lines


def bodies_rejected(spark, root):
    from focuslens.sources.ingest import validate_event_bodies
    v = validate_event_bodies(read_table(spark, root, "payloads"), AS_OF)
    return [r.body or "" for r in v.where(F.col("reason").isNotNull()).orderBy("payload_id").collect()]


def test_stream_ingest_resumes_without_loss_or_repeat(spark, tables):
    from focuslens.streaming.ingest import run_ingest_once
    root = str(tables / "sf0.01")
    payloads = read_table(spark, root, "payloads")
    src, out = scratch(), scratch()
    parts = [payloads.where(F.col("payload_id") % 3 == i) for i in range(3)]
    for i, part in enumerate(parts):
        part.write.parquet(f"{src}/batch={i}")
        # A fresh run each time: it must pick up only the new files.
        run_ingest_once(spark, src, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt", AS_OF,
                        max_files_per_trigger=1, glob="*.parquet")
    got = spark.read.parquet(f"{out}/events").drop("event_date")
    assert got.select("event_id").distinct().count() == got.count()
    want = Q.ingest_event_payloads(spark, root, out_base=scratch())
    cols = ["payload_id", "event_type", "start_time", "duration_minutes", "focus_score"]
    assert rows(got, *cols) == rows(want, *cols)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() + got.count() == payloads.count()


def test_stream_sessionize_equals_batch_up_to_cutoff(spark, tables):
    from datetime import timedelta
    from focuslens.streaming.sessionize import read_batches, run_sessionize
    root = str(tables / "sf0.001")
    samples = read_table(spark, root, "focus_samples")
    src, out = scratch(), scratch()
    lo, hi = samples.agg(F.min("sample_id"), F.max("sample_id")).first()
    edges = [lo + (hi - lo + 1) * i // 4 for i in range(5)]
    for i in range(4):
        samples.where((F.col("sample_id") >= edges[i]) & (F.col("sample_id") < edges[i + 1])) \
            .write.parquet(f"{src}/part={i}")
        # A fresh run after each arrival: it resumes from checkpoint and state.
        run_sessionize(spark, src, f"{out}/sessions", f"{out}/late", f"{out}/ckpt", f"{out}/state",
                       max_files_per_trigger=1, glob="*.parquet")
    got = read_batches(spark, f"{out}/sessions")
    cutoff = samples.agg(F.max("ts")).first()[0] - timedelta(days=4)
    batch = sessionize(samples)
    cols = ["user_id", "event_type", "start_time", "emitted_at", "duration_minutes", "metadata"]
    have = rows(got, *cols)
    assert len(have) == len(set(have))
    assert set(rows(batch.where(F.col("emitted_at") <= F.lit(cutoff)), *cols)) <= set(have)
    assert set(have) <= set(rows(batch, *cols))


def test_late_samples_join_no_session(spark):
    """Made-up samples of two users, most in order of time, some up to six days behind."""
    import random
    from datetime import timedelta
    from focuslens.streaming.sessionize import SAMPLE_SCHEMA, read_batches, run_sessionize
    rng, start = random.Random(4), datetime(2024, 1, 1)
    delay, samples = timedelta(days=4), []
    for i in range(400):
        behind = timedelta(minutes=rng.choice([0, 0, 0, 0, 100, 4000, 8000]))
        title = rng.choice(["main.py - PyCharm", "main.py - PyCharm", "Netflix", ""])
        samples.append((i, rng.randrange(2), start + timedelta(minutes=60 * i) - behind, title))
    samples[50] = (50, 0, samples[49][2] - delay, "Netflix")  # just within the delay
    top, late = start - timedelta(days=99), set()
    for i, _, ts, _ in samples:
        if top - ts > delay:
            late.add(i)
        top = max(top, ts)
    assert 20 < len(late) < 100 and 50 not in late
    on_time = spark.createDataFrame([s for s in samples if s[0] not in late], SAMPLE_SCHEMA)
    cols = ["user_id", "event_type", "start_time", "emitted_at", "duration_minutes", "metadata"]
    every = rows(sessionize(on_time), *cols)
    again = [samples[i] for i in [*sorted(late)[:5], 3, 4, 200]]  # delivered a second time, at the end
    for edges in ([0, 400], [0, 1, 90, 91, 250, 400]):
        src, out = scratch(), scratch()
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            part = samples[a:b] + (again if b == 400 else [])
            rng.shuffle(part)
            spark.createDataFrame(part, SAMPLE_SCHEMA).coalesce(1).write.parquet(f"{src}/part={k}")
            run_sessionize(spark, src, f"{out}/sessions", f"{out}/late", f"{out}/ckpt", f"{out}/state", delay,
                           glob="*.parquet")
        assert [r[0] for r in rows(read_batches(spark, f"{out}/late"), "sample_id")] == sorted(late)
        have = rows(read_batches(spark, f"{out}/sessions"), *cols)
        assert len(have) == len(set(have)) and set(have) <= set(every)
        assert {r for r in every if r[3] <= top - delay} <= set(have)


def test_refresh_focus_features_writes_the_three_tables(spark, tables):
    import glob
    root = str(tables / "sf0.01")
    base = scratch()
    summary = Q.refresh_focus_features(spark, root, out_base=base)
    assert rows(summary, *summary.columns) == rows(Q.feature_store_summary(spark, root),
                                                    *summary.columns)
    for name, query in [("feature_frame", Q.feature_frame), ("quantile_forecast", Q.quantile_forecast),
                        ("anomaly_risk", Q.anomaly_risk)]:
        (path,) = glob.glob(f"{base}/{name}/snapshot=*")
        written = spark.read.parquet(path)
        expected = query(spark, root)
        assert rows(written, *expected.columns) == rows(expected, *expected.columns), name
