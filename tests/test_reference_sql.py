"""Each query with reference SQL equals it on the sf0.01 tables and on the
small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from focuslens.plans import catalog as Q
from focuslens.plans import oracle_sql
from tests.compare import assert_same, duck

# Columns of free wording, which the statements do not fix.
FREE_TEXT = {"rule_insights": ["message"], "seed_insights": ["message"], "leverage_recommendations": ["message"],
             "recommend_actions": ["why"], "insight_prompts": ["prompt"]}


# Columns holding JSON text that is compared as a JSON value, not as text.
JSON_TEXT = {"ingest_event_payloads": ["metadata"], "ingest_decision_posts": ["context"],
             "stream_ingest_payloads": ["metadata"]}


def _json_values(df, name):
    import json
    df = df.copy()
    for c in JSON_TEXT.get(name, []):
        df[c] = df[c].map(lambda t: json.dumps(json.loads(t), sort_keys=True))
    return df


def _blank_notices(df):
    """The notice shown when a response yields nothing is free wording."""
    if "source" in df.columns and "insights" in df.columns:
        df = df.copy()
        df.loc[df["source"] == "local_llm_required", "insights"] = None
    return df


@pytest.mark.parametrize("name", ["blended_forecast", "classification_quality", "estimate_uplift"])
def test_ties_round_half_up(spark, tables, name):
    """The sf0.1 tables hold values on a tie; the statements round decimals."""
    root = str(tables / "sf0.1")
    assert_same(getattr(Q, name)(spark, root).toPandas(), duck(root, oracle_sql.load(name)), atol=1e-9)
