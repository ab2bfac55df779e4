"""Every query bound to a folder of Parquet tables.

Each function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, reads what it needs and returns the result
DataFrame lazily.  ``as_of`` and ``tz`` default to the snapshot's reporting
instant and the default zone; pass others to report a different moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from focuslens import config as C
from focuslens.operators import backtest as BT
from focuslens.operators import dashboard as D
from focuslens.operators import decisions as B
from focuslens.operators import events as E
from focuslens.operators import features as FT
from focuslens.operators import forecast as FC
from focuslens.operators import graph as G
from focuslens.operators import insights as I
from focuslens.operators import regime as RG
from focuslens.operators import representation as R
from focuslens.operators import sessions as S
from focuslens.plans import jobs as J
from focuslens.functions.core import round_half_up
from focuslens.session import scratch_dir
from focuslens.sources.tables import TABLES, read_table, users_of

AS_OF = C.REPORT_AS_OF
TZ = C.DEFAULT_TZ


def _ev(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_events")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return users_of(read_table(spark, root, "profiles"))


# ---- per-event projections -------------------------------------------------

def classify_event(spark, root):
    """Activity class (Productive, Waste, Neutral) of every stored event."""
    return E.classify_event(_ev(spark, root))


def activity_flags(spark, root):
    """Productive and waste flags of every event under the feature rules."""
    return E.activity_flags(_ev(spark, root))


def filter_by_type(spark, root):
    """Events whose type names focused study work (deep work, study, algorithm)."""
    return E.filter_by_type(_ev(spark, root))


def local_time_features(spark, root, tz: str = TZ):
    """Local wall-clock time, date, hour and Monday-based weekday of every event."""
    return E.local_time_features(_ev(spark, root), tz)


def class_minutes(spark, root):
    """Per event: productive minutes, waste minutes and focus as a double."""
    return E.class_minutes(_ev(spark, root))


def activity_label(spark, root):
    """Graph label and weekly-rollup label and app of every event."""
    return E.activity_label(_ev(spark, root))


def event_text(spark, root):
    """The text that represents each event for embedding and keyword rules."""
    return E.event_text(_ev(spark, root))


def keyword_fallback(spark, root):
    """Keyword class and fixed confidence of each event's text."""
    return E.keyword_fallback(_ev(spark, root))


def hash_embed(spark, root):
    """64-dimensional signed feature-hash vector of each event's text."""
    return E.hash_embed(_ev(spark, root))


# ---- dashboard ---------------------------------------------------------------

def deep_work_today(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Minutes of deep work each user logged today."""
    return D.deep_work_today(D.today_events(_ev(spark, root), as_of, tz), _users(spark, root))


def best_focus_hour(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's local hour of today with the highest mean focus."""
    return D.best_focus_hour(D.today_events(_ev(spark, root), as_of, tz), _users(spark, root))


def deep_work_days(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Local dates with deep work, per user, over all history."""
    return D.deep_work_days(_ev(spark, root), as_of, tz)


def deep_work_streak(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's run of consecutive deep-work days ending today."""
    return D.deep_work_streak(_ev(spark, root), _users(spark, root), as_of, tz)


def weekly_trend(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Daily focus and minutes of focused study work over the week, empty days kept."""
    return D.weekly_trend(D.week_events(_ev(spark, root), as_of, tz), _users(spark, root), as_of, tz)


def focus_heatmap(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Mean focus per day of the week and local hour: a dense 7×24 grid per user."""
    return D.focus_heatmap(D.week_events(_ev(spark, root), as_of, tz), _users(spark, root), as_of, tz)


def heatmap_coverage(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Populated heatmap cells per user and their focus bands."""
    return D.heatmap_coverage(focus_heatmap(spark, root, as_of, tz))


def hour_profile(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Mean of each hour's rounded heatmap cells over the week."""
    return D.hour_profile(focus_heatmap(spark, root, as_of, tz))


def best_focus_window(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's best two adjacent hours of the week."""
    return D.best_focus_window(hour_profile(spark, root, as_of, tz))


def class_totals(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Week minutes per activity class, all three classes per user."""
    return D.class_totals(D.week_events(_ev(spark, root), as_of, tz), _users(spark, root))


def week_shares(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Week total minutes and productive and waste percentages."""
    return D.week_shares(class_totals(spark, root, as_of, tz))


def today_analysis(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Today's minutes per class and mean focus."""
    return D.today_analysis(D.today_events(_ev(spark, root), as_of, tz), _users(spark, root))


def activity_rollup(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Week minutes, sessions and last-seen time per activity (label, app, class)."""
    return D.activity_rollup(D.with_activity(D.week_events(_ev(spark, root), as_of, tz)))


def top_activities(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's 40 largest activities of the week."""
    return D.top_activities(activity_rollup(spark, root, as_of, tz))


def top_drivers(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Leading waste and productive activity among the week's top 40."""
    return D.top_drivers(top_activities(spark, root, as_of, tz), _users(spark, root))


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---- features, forecasts, risk ----------------------------------------------

def feature_frame(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Per-event features over 60 days: local hour and weekday, flags, gap and type switch."""
    return FT.feature_frame(_ev(spark, root), as_of, tz)


def feature_store_summary(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Per user: lookback, feature row count and feature column names."""
    return FT.feature_store_summary(feature_frame(spark, root, as_of, tz), _users(spark, root))


def refresh_focus_features(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Hourly job: write feature frame, quantile forecast and anomaly risk; return the summary."""
    return J.refresh_focus_features(_ev(spark, root), _users(spark, root), as_of,
                                    out_base or scratch_dir(spark, "focus_features"), tz)


def quantile_forecast(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Exact P10/P50/P90 of focus for each of the next 24 local hours."""
    return FT.quantile_forecast(feature_frame(spark, root, as_of, tz), as_of, tz)


def approx_quantile_forecast(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """The same forecast with approximate quantiles of bounded rank error."""
    return FT.approx_quantile_forecast(feature_frame(spark, root, as_of, tz), as_of, tz)


def daily_minutes(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Productive and waste minutes and focus totals per observed local day."""
    return FT.daily_minutes(_ev(spark, root), as_of, tz)


def period_split(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Recent week and the two baseline styles over each user's observed days."""
    return FT.period_split(daily_minutes(spark, root, as_of, tz)).select(
        "user_id", "local_date", "n_days", "is_recent", "in_risk_baseline", "in_regime_baseline")


def anomaly_risk(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Normal, medium or high risk from productive drop and waste growth."""
    return FT.anomaly_risk(FT.period_split(daily_minutes(spark, root, as_of, tz)), _users(spark, root))


def horizon_lookup(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Focus history of each of the next 24 local hours' hour of day."""
    return FT.horizon_lookup(feature_frame(spark, root, as_of, tz), _users(spark, root), as_of, tz)


def recent_focus_mean(spark, root, as_of: datetime = AS_OF):
    """Mean of each user's latest 24 focus scores (6.0 when none)."""
    return FT.recent_focus_mean(_ev(spark, root), _users(spark, root), as_of)


def blended_forecast(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Predicted focus, productive potential and waste risk for the next 24 hours."""
    ev = _ev(spark, root)
    return FC.blended_forecast(ev, FT.recent_focus_mean(ev, _users(spark, root), as_of), as_of, tz)


def detect_regime(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Normal, exam or burnout regime from six weeks of daily minutes."""
    return RG.detect_regime(_ev(spark, root), _users(spark, root), as_of, tz)


def ranked_schedule(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's best eight next-day one-hour blocks with a suggested task."""
    return FC.ranked_schedule(blended_forecast(spark, root, as_of, tz), detect_regime(spark, root, as_of, tz))


def backfill_daily_regimes(spark, root, first: datetime = datetime(2024, 1, 8, 18, 0), last: datetime = AS_OF,
                           tz: str = TZ):
    """The regime as it would have been at the same time on each day from
    ``first`` to ``last`` (by default the snapshot's history)."""
    return RG.backfill_daily_regimes(_ev(spark, root), _users(spark, root), first, last, tz)


def regime_snapshot_job(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Daily job: upsert each user's regime into the snapshot table."""
    return J.regime_snapshot_job(_ev(spark, root), _users(spark, root), _t(spark, root, "regime_snapshots"), as_of,
                                 out_base or scratch_dir(spark, "regime"), tz)


def seasonal_forecast(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Per-user trend + daily + weekly seasonal regression; tomorrow's 24 hours."""
    return FC.seasonal_forecast(_ev(spark, root), as_of, tz)


def tomorrow_peak_hours(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's two best predicted hours of tomorrow as labelled slots."""
    return FC.tomorrow_peak_hours(seasonal_forecast(spark, root, as_of, tz))


def backtest_focus_forecasts(spark, root, tz: str = TZ):
    """How far the three focus forecasts of each past day were from the scores then given."""
    return BT.forecast_errors(BT.scored_forecasts(_ev(spark, root), tz))


# ---- decisions ----------------------------------------------------------------

def _logs(spark, root):
    return _t(spark, root, "interventions")


def action_space(spark, root):
    """Each user's candidate actions: three defaults plus every logged action."""
    return B.action_space(_users(spark, root), _logs(spark, root))


def recent_context(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Local hour, last three hours' minutes per class, recent focus and regime."""
    ev, users = _ev(spark, root), _users(spark, root)
    return B.recent_context(ev, users, RG.detect_regime(ev, users, as_of, tz), as_of, tz)


def action_prior(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Context prior of each candidate action."""
    return B.action_prior(action_space(spark, root), recent_context(spark, root, as_of, tz))


def latest_interventions(spark, root):
    """Ranks of each user's newest 500 logs and newest 1,000 rewarded logs."""
    return B.latest_interventions(_logs(spark, root))


def recommend_actions(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Hourly job: each user's two best next actions (prior + reward + exploration)."""
    logs, users = _logs(spark, root), _users(spark, root)
    actions = B.action_space(users, logs)
    return B.recommend_actions(actions, action_prior(spark, root, as_of, tz), B.ranked_logs(logs), users)


def estimate_uplift(spark, root):
    """Per action, mean reward minus the overall mean over the newest rewarded logs."""
    logs, users = _logs(spark, root), _users(spark, root)
    return B.estimate_uplift(B.action_space(users, logs), B.ranked_logs(logs), users)


def evaluate_recommendations(spark, root, tz: str = TZ, out_base: str | None = None):
    """Rewards of logs that did what would have been recommended just before, and of the others."""
    return J.evaluate_recommendations(_logs(spark, root), _ev(spark, root), _users(spark, root),
                                      out_base or scratch_dir(spark, "evaluation"), tz)


# ---- transition graph -----------------------------------------------------------

def _edges(spark, root):
    return _t(spark, root, "influence_edges")


def transitions(spark, root, as_of: datetime = AS_OF):
    """Consecutive event pairs over 60 days with labels, gap and target class."""
    return G.transitions(_ev(spark, root), as_of)


def build_influence_edges(spark, root, as_of: datetime = AS_OF):
    """Weighted directed edges between activity labels."""
    return G.influence_edges(transitions(spark, root, as_of))


def rebuild_influence_graph(spark, root, as_of: datetime = AS_OF, out_base: str | None = None):
    """Six-hourly job: rebuild graphs, keeping those of users with too little data."""
    table, _ = J.rebuild_influence_graph(_ev(spark, root), _edges(spark, root), as_of,
                                         out_base or scratch_dir(spark, "graph"))
    return table


def top_edges(spark, root):
    """Each user's 120 heaviest stored edges."""
    return G.top_edges(_edges(spark, root))


def graph_nodes(spark, root):
    """Distinct labels of each user's 5,000 heaviest edges."""
    return G.graph_nodes(G.scored_edges(_edges(spark, root)))


def node_scores(spark, root):
    """Top 40 labels by weighted outgoing and incoming influence."""
    return G.node_scores(G.scored_edges(_edges(spark, root)))


def leverage_recommendations(spark, root):
    """For the eight most influential labels, up to three likely next activities."""
    scored = G.scored_edges(_edges(spark, root))
    return G.leverage_recommendations(scored, G.node_scores(scored), _users(spark, root))


# ---- upkeep of the tables ----------------------------------------------------------

def remove_resent_events(spark, root, out_base: str | None = None):
    """The event table without copies that clients stored again after a timed-out request."""
    return J.remove_resent_events(_ev(spark, root), _t(spark, root, "activity_embeddings"),
                                  out_base or scratch_dir(spark, "resent"))


def export_user_data(spark, root, out_base: str | None = None):
    """Every stored record of every user as JSON, also written to a folder per user."""
    return J.export_user_data({name: _t(spark, root, name) for name in TABLES}, out_base or scratch_dir(spark, "export"))


# ---- embeddings -------------------------------------------------------------------

def _vectors(spark, root, as_of, tz):
    return R.lookback_vectors(_ev(spark, root), as_of, tz)


def embed_texts(spark, root, encoder=None):
    """Event text vectors from a caller-supplied encoder, else the hash embedding."""
    return R.embed_texts(E.with_event_text(_ev(spark, root)), encoder).select(
        "event_id", "user_id", "text", "embedding", "used_hash_fallback")


def class_prototypes(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Normalised mean vector per user and class over 45 days."""
    return R.class_prototypes(_vectors(spark, root, as_of, tz))


def prototype_classify(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Softmax prototype classification with keyword fallback."""
    v = R.with_busy(_vectors(spark, root, as_of, tz))
    out = R.prototype_classify(v, R.class_prototypes(v))
    return out.select("event_id", "user_id", "predicted_class",
                      round_half_up("raw_confidence", 4).alias("confidence"), "used_fallback")


def spherical_kmeans(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Three cosine k-means clusters per user with fixed seeding and eight steps."""
    return R.spherical_kmeans(_vectors(spark, root, as_of, tz))


def refresh_embeddings(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Two-hourly job: embed, classify, cluster and upsert stored embeddings."""
    table, _ = J.refresh_embeddings(_ev(spark, root), _t(spark, root, "activity_embeddings"), _users(spark, root),
                                    as_of, out_base or scratch_dir(spark, "embeddings"), tz)
    return table


def representation_summary(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Per user: events processed, fallbacks, class counts and mean confidence."""
    v = R.with_busy(_vectors(spark, root, as_of, tz))
    return R.representation_summary(R.prototype_classify(v, R.class_prototypes(v)), _users(spark, root))


def embeddings_with_events(spark, root, as_of: datetime = AS_OF):
    """Recently updated stored embeddings joined to their events."""
    return R.embeddings_with_events(_t(spark, root, "activity_embeddings"), _ev(spark, root), as_of)


def classification_quality(spark, root, as_of: datetime = AS_OF):
    """Agreement of stored predictions with the rule-based class."""
    return R.classification_quality(embeddings_with_events(spark, root, as_of), _users(spark, root))


def top_mismatches(spark, root, as_of: datetime = AS_OF):
    """Each user's ten newest disagreements between stored and rule-based class."""
    return R.top_mismatches(embeddings_with_events(spark, root, as_of))


# ---- insights and the dashboard document -------------------------------------------

def seed_insights(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Best two-hour window message and waste-over-productive warning."""
    return I.seed_insights(best_focus_window(spark, root, as_of, tz), class_totals(spark, root, as_of, tz),
                           _users(spark, root))


def rule_insights(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Rule-based advice from the week's class split."""
    return I.rule_insights(class_totals(spark, root, as_of, tz))


def insight_prompts(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """One language-model prompt per user with class totals and top activities."""
    return I.insight_prompts(class_totals(spark, root, as_of, tz), top_activities(spark, root, as_of, tz),
                             _users(spark, root))


def clean_insights(spark, root):
    """Up to three cleaned insight lines per generated response."""
    return I.clean_insights(_t(spark, root, "llm_responses"))


def user_dashboard(spark, root, as_of: datetime = AS_OF, tz: str = TZ):
    """Each user's dashboard document (the flagship query)."""
    return J.user_dashboard(_ev(spark, root), _users(spark, root), _t(spark, root, "llm_responses"), as_of, tz)


# ---- ingest, replay and sessions --------------------------------------------------------

def ingest_event_payloads(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Validate event posts, append accepted events, quarantine the rest."""
    return J.ingest_event_payloads(_t(spark, root, "payloads"), _ev(spark, root), as_of,
                                   out_base or scratch_dir(spark, "ingest"), tz)


def ingest_decision_posts(spark, root, out_base: str | None = None):
    """Validate action-log posts, append accepted logs, quarantine the rest."""
    return J.ingest_decision_posts(_t(spark, root, "decision_posts"), _logs(spark, root),
                                   out_base or scratch_dir(spark, "decisions"))


def replay_offline_buffer(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Write event bodies as a JSON-lines buffer and replay it through ingest."""
    base = out_base or scratch_dir(spark, "replay")
    payloads = _t(spark, root, "payloads")
    J.write_buffer(payloads, f"{base}/buffer")
    return J.replay_buffer(payloads, f"{base}/buffer", _ev(spark, root), as_of, base, f"{base}/buffer-next", tz)


def extract_app(spark, root):
    """Application name of each distinct window title."""
    return S.title_apps(_t(spark, root, "focus_samples"))


def categorize_titles(spark, root):
    """Activity type, class, platform, context and trigger of each distinct title."""
    return S.categorize_titles(_t(spark, root, "focus_samples"))


def sessionize_samples(spark, root, out_base: str | None = None):
    """Window samples → activity sessions, appended as events."""
    return J.sessionize_samples(_t(spark, root, "focus_samples"), _ev(spark, root),
                                out_base or scratch_dir(spark, "sessions"))


def _arriving(root: str, table: str) -> str:
    """A pattern for streams that matches the table as one file or as a folder
    of part files; a plain path would have to be a folder."""
    return f"{root}/{table}.parque[t]"


def stream_ingest_payloads(spark, root, as_of: datetime = AS_OF, tz: str = TZ, out_base: str | None = None):
    """Continuous, checkpointed event ingest over arriving payload files."""
    from focuslens.streaming.ingest import run_ingest_once
    base = out_base or scratch_dir(spark, "stream-ingest")
    run_ingest_once(spark, _arriving(root, "payloads"), f"{base}/streamed_events", f"{base}/quarantine",
                    f"{base}/checkpoint", as_of, tz)
    return spark.read.parquet(f"{base}/streamed_events").select("payload_id", "user_id", "event_type", "start_time",
                                                      "duration_minutes", "focus_score", "metadata")


def stream_sessionize_samples(spark, root, out_base: str | None = None):
    """Continuous sessionization with open runs carried between micro-batches."""
    from focuslens.streaming.sessionize import read_batches, run_sessionize
    base = out_base or scratch_dir(spark, "stream-sessions")
    run_sessionize(spark, _arriving(root, "focus_samples"), f"{base}/sessions", f"{base}/late_samples",
                   f"{base}/checkpoint", f"{base}/state")
    return read_batches(spark, f"{base}/sessions")
