"""Response cleaning, the seasonal regression and caller-supplied encoders,
on rows built here."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from focuslens.operators import insights as I
from focuslens.operators import representation as R

AS_OF = datetime(2024, 3, 31, 18, 0)


def test_clean_insights(spark):
    # Made-up model responses for the test.
    rows = [
        (1, 1, "- Take a walk after lunch -\r\n\r\n  \n• Block social apps at night\n1. Review notes\nok\n"
               "- Sleep earlier to keep focus -  \n- A fourth usable line here"),
        (2, 1, None),
        (3, 2, "short\n - - \n"),
        (4, 2, "Primera línea útil Zweite nützliche Zeile\rdritte Zeile ist auch lang"),
    ]
    df = spark.createDataFrame(rows, "response_id long, user_id long, response string")
    got = {r.response_id: (r.insights, r.source) for r in I.clean_insights(df).collect()}
    assert got[1] == (["Take a walk after lunch", "• Block social apps at night", "1. Review notes"], "local_llm")
    assert got[2][1] == "local_llm_required" and len(got[2][0]) == 3
    assert got[3][1] == "local_llm_required"
    assert got[4] == (["Primera línea útil", "Zweite nützliche Zeile", "dritte Zeile ist auch lang"], "local_llm")


def test_embed_texts_with_encoder_and_fallback(spark):
    df = spark.createDataFrame([(1, "deep work"), (2, "deep work"), (3, "netflix")], "event_id long, text string")

    def encoder(texts):
        return np.array([[len(t), 1.0, 0.0] for t in texts])

    out = {r.event_id: r for r in R.embed_texts(df, encoder).collect()}
    assert not out[1].used_hash_fallback
    assert np.allclose(out[1].embedding, np.array([9.0, 1.0, 0.0]) / np.linalg.norm([9.0, 1.0, 0.0]))
    assert out[1].embedding == out[2].embedding

    def broken(texts):
        raise RuntimeError("model missing")

    fb = {r.event_id: r for r in R.embed_texts(df, broken).collect()}
    assert all(r.used_hash_fallback and len(r.embedding) == 64 for r in fb.values())
