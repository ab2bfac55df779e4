"""Prototypes and prototype classification on whole tables against a NumPy
computation per user."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from focuslens import config as C
from focuslens.operators import representation as R
from focuslens.plans import catalog as Q
from tests.test_rules import brute_hash

FALLBACK = [(C.FALLBACK_WASTE_WORDS, "Waste", 0.55), (C.FALLBACK_PRODUCTIVE_WORDS, "Productive", 0.58)]


def fallback(text):
    t = text.lower()
    for words, cls, conf in FALLBACK:
        if any(w in t for w in words):
            return cls, conf
    return "Neutral", 0.45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prototypes_and_classification(spark, tables, folder):
    root = str(tables / folder)
    lookback = {r.event_id for r in R.lookback_vectors(Q._ev(spark, root), Q.AS_OF).select("event_id").collect()}
    texts = {r.event_id: (r.user_id, r.text) for r in Q.event_text(spark, root).collect() if r.event_id in lookback}
    classes = {r.event_id: r["class"] for r in Q.classify_event(spark, root).collect()}
    by_user = defaultdict(list)
    for eid, (user, text) in texts.items():
        by_user[user].append((eid, np.array(brute_hash(text)), classes[eid], text))
    protos = {}
    for user, rows in by_user.items():
        for cls in C.CLASSES:
            vs = [v for _, v, c, _ in rows if c == cls]
            m = np.mean(vs, axis=0) if vs else np.zeros(64)
            n = np.linalg.norm(m)
            protos[(user, cls)] = m / n if n > 0 else m
    got = {(r.user_id, r["class"]): r for r in Q.class_prototypes(spark, root).collect()}
    assert set(got) == set(protos)
    for key, p in protos.items():
        assert np.allclose(got[key].prototype, p, atol=1e-9), key
    pred = {r.event_id: r for r in Q.prototype_classify(spark, root).collect()}
    assert set(pred) == set(texts)
    for user, rows in by_user.items():
        for eid, v, _, text in rows:
            s = np.array([v @ protos[(user, c)] for c in C.CLASSES])
            e = np.exp(s - s.max())
            p = e / e.sum()
            best = int(np.argmax(np.round(p, 9)))
            cls, conf = C.CLASSES[best], p[best]
            fb = conf < 0.45
            if fb:
                cls, conf = fallback(text)
            r = pred[eid]
            assert (r.predicted_class, r.used_fallback) == (cls, fb), eid
            half_up = float(Decimal(repr(float(conf))).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            assert abs(r.confidence - half_up) < 1e-9, eid


def test_busy_accounts_get_the_same_results(spark, tables):
    vectors = Q._vectors(spark, str(tables / "sf0.001"), Q.AS_OF, Q.TZ)
    found = []
    for least in (10_000, 5):
        v = R.with_busy(vectors, least)
        assert v.where("busy").isEmpty() == (least > 5)
        found.append((sorted(R.spherical_kmeans(v).collect()), sorted(
            R.prototype_classify(v, R.class_prototypes(v)).select("event_id", "predicted_class", "used_fallback").collect())))
    assert found[0] == found[1]
