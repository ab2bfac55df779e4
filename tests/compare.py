"""Frame comparison helpers for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("profiles", "focus_samples", "activity_events", "interventions", "influence_edges",
          "activity_embeddings", "llm_responses", "payloads", "decision_posts", "regime_snapshots")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, atol: float = 1e-6) -> None:
    """Same rows regardless of order; floats within ``atol``."""
    assert sorted(spark_df.columns) == sorted(ref.columns), (list(spark_df.columns), list(ref.columns))
    ref = ref[list(spark_df.columns)]
    a, b = _norm(spark_df), _norm(ref)
    assert len(a) == len(b), (len(a), len(b))
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys, na_position="first").reset_index(drop=True) if keys else a
    b = b.sort_values(keys, na_position="first").reset_index(drop=True) if keys else b
    for c in keys:
        left = a[c].astype(object).where(a[c].notna(), None)
        right = b[c].astype(object).where(b[c].notna(), None)
        if pd.api.types.is_datetime64_any_dtype(a[c]) or pd.api.types.is_datetime64_any_dtype(b[c]):
            left, right = pd.to_datetime(a[c]), pd.to_datetime(b[c])
            assert (left.isna() == right.isna()).all() and (left[left.notna()] == right[right.notna()]).all(), c
            continue
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(left, right)) if not (x == y or (x is None and y is None))]
        assert not bad, (c, bad[:5])
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        assert (np.isnan(x) == np.isnan(y)).all(), (c, "null mismatch")
        m = ~np.isnan(x)
        diff = np.abs(x[m] - y[m])
        assert (diff <= atol).all(), (c, float(diff.max()), a.loc[m, :][diff > atol].head(3).to_dict("records"))
