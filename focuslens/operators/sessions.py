"""Window titles → activity sessions, as the desktop poller builds them.

A run is a maximal stretch of a user's consecutive samples (by ts, then
sample_id) with the same activity type; an empty or missing title is no
activity.  A run ends at the next sample of another type or with no
activity, whose ts is the session's ``emitted_at``; its duration is its
sample count.  Runs shorter than the minimum are dropped without merging
their neighbours, and a user's last run, never ended, is not emitted.

Runs are found within each hour of a user first, so one busy account is
spread over many tasks; then those at the edges of the hours are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.classify import extract_app, with_title_category, with_title_type
from focuslens.operators.timeline import bucket_runs, joined_runs, partition_by_bucket, time_bucket
from focuslens.session import written

SESSION_COLUMNS = ["user_id", "event_type", "start_time", "emitted_at", "duration_minutes", "metadata"]


def title_apps(samples: DataFrame) -> DataFrame:
    """Application name of each distinct non-null title."""
    titles = samples.where(F.col("window_title").isNotNull()).select("window_title").distinct()
    return titles.select("window_title", extract_app(F.col("window_title")).alias("app"))


def categorize_titles(samples: DataFrame) -> DataFrame:
    """Activity type, class, platform, context, trigger and app of each
    distinct non-empty title."""
    titles = (samples.where(F.col("window_title").isNotNull() & (F.col("window_title") != ""))
              .select("window_title").distinct())
    return with_title_category(titles).select("window_title", "cat.event_type", "cat.classification",
                                              "cat.platform", "cat.context", "cat.trigger", "cat.app")


def session_metadata(cat: F.Column, title: F.Column) -> F.Column:
    """Metadata JSON of a session: the first sample's categorisation; unset
    keys are omitted (``to_json`` drops null fields)."""
    return F.to_json(F.struct(cat["platform"].alias("platform"), cat["context"].alias("context"),
                              cat["classification"].alias("classification"), cat["trigger"].alias("trigger"),
                              cat["app"].alias("app"), title.alias("raw_title")))


def label_samples(samples: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Deduplicated samples with their activity type (null = no activity).

    Copies of a sample share user and ts, so after one hash partitioning by
    (user, hour bucket) they meet in the same partition: the deduplication
    and every later window on the timeline reuse that single shuffle.
    """
    parted = partition_by_bucket(samples.select("user_id", "sample_id", "ts", "window_title"), ["user_id"],
                                 time_bucket("ts", bucket_minutes))
    return with_title_type(parted.dropDuplicates(["user_id", "_tl_bucket", "sample_id"]))


def sessionize(samples: DataFrame, min_samples: int = C.MIN_SESSION_SAMPLES, materialize: bool = True,
               bucket_minutes: int = 60) -> DataFrame:
    """Sessions of every user from raw samples (see module notes).

    The samples are shuffled once by (user, hour bucket).  The runs of each
    bucket are read twice, so with ``materialize`` they are written once.
    Only the first title of a session is categorised in full.
    """
    timeline = ["user_id"], ["ts", "sample_id"], "atype", "ts"
    parts = bucket_runs(label_samples(samples, bucket_minutes).withColumn("n", F.lit(1).cast("long")), *timeline,
                        time_bucket("ts", bucket_minutes))
    runs = joined_runs(written(parts, "bucket-runs") if materialize else parts, *timeline)
    done = runs.where(F.col("atype").isNotNull() & F.col("ended_at").isNotNull() & (F.col("n") >= min_samples))
    return with_title_category(done).select(
        "user_id", F.col("atype").alias("event_type"), F.col("ts").alias("start_time"),
        F.col("ended_at").alias("emitted_at"), F.col("n").cast("int").alias("duration_minutes"),
        session_metadata(F.col("cat"), F.col("window_title")).alias("metadata"))
