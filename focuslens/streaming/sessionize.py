"""Live sessionization that scales with a very hot account.

Samples arrive in the order of their sample_id, which is not that of their time.
A sample is late when one that arrived before it is newer by more than the
delay. Each micro-batch (``foreachBatch``) judges its samples by the largest
time that arrived before each of them, writes the late ones to a table of their
own, and adds the others to those pending from earlier batches. Every pending
sample that is at least the delay older than the newest one is then folded into
sessions with the same runs per hour as the batch job, since none can
arrive before it any more. The open run of each user is carried between batches
as one row, so the fold never gathers one account's samples into a single task
or state entry.

State lives in versioned folders ``<state>/v=<batch id>`` (pending samples,
open runs, newest time and last id), committed with a marker file after all
three are written; sessions and late samples go to ``batch=<batch id>`` folders,
overwritten if a batch is replayed. With the source offsets in the query's
checkpoint, a stopped stream resumes without losing or repeating a sample or a
session. A redelivered sample counts once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.classify import with_title_category
from focuslens.functions.core import ts_lit
from focuslens.operators.sessions import session_metadata
from focuslens.operators.timeline import bucket_runs, hour_bucket, joined_runs
from focuslens.session import written

SAMPLE_SCHEMA = "sample_id bigint, user_id bigint, ts timestamp_ntz, window_title string"
CAT_TYPE = ("struct<event_type:string, classification:string, platform:string, context:string, "
            "trigger:string, app:string>")
OPEN_SCHEMA = (f"user_id bigint, sample_id bigint, ts timestamp_ntz, atype string, w bigint, "
               f"first_ts timestamp_ntz, first_title string, first_cat {CAT_TYPE}")
META_SCHEMA = "newest timestamp_ntz, last_id bigint"
COMMIT_MARK = "_COMMITTED"
# Consecutive ids that one window partition holds.
SPAN = 100_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_version(spark: SparkSession, state: str, before: int) -> int | None:
    root, fs = _fs(spark, state)
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and int(name[2:]) < before and \
                fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARK)):
            found.append(int(name[2:]))
    return max(found) if found else None


def with_lateness(samples: DataFrame, newest: datetime | None, delay: timedelta) -> DataFrame:
    """Add ``late``: whether ``newest`` or a sample of a smaller id is newer by
    more than ``delay``. The running maximum is taken within spans of ids, and
    carried between them by a table of one row per span."""
    samples = samples.withColumn("_span", F.floor(F.col("sample_id") / SPAN))
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = samples.groupBy("_span").agg(F.max("ts").alias("_top")).select("_span", F.max("_top").over(before).alias("_carried"))
    within = Window.partitionBy("_span").orderBy("sample_id").rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit(None).cast("timestamp_ntz") if newest is None else ts_lit(newest)
    top = F.greatest(first, F.col("_carried"), F.max("ts").over(within))
    late = F.coalesce(F.col("ts") + F.lit(delay) < top, F.lit(False))
    return samples.join(spans, "_span").withColumn("late", late).drop("_span", "_carried")


def fold_ready(ready: DataFrame, open_runs: DataFrame, min_samples: int = C.MIN_SESSION_SAMPLES):
    """Sessions ended among ``ready`` samples (continuing each user's open
    run) and the new open runs.  Returns (sessions, open_runs)."""
    cat = with_title_category(ready).withColumn("atype", F.col("cat.event_type"))
    real = cat.select("user_id", "sample_id", "ts", "atype", F.lit(1).cast("bigint").alias("w"),
                      F.col("ts").alias("first_ts"), F.col("window_title").alias("first_title"),
                      F.col("cat").alias("first_cat"))
    rows = real.unionByName(open_runs.select(*real.columns)).withColumnRenamed("w", "n")
    timeline = ["user_id"], ["ts", "sample_id"], "atype", "first_ts"
    # Both the ended sessions and the new open runs come from this table.
    runs = joined_runs(written(bucket_runs(rows, *timeline, hour_bucket("ts")), "bucket-runs"), *timeline)
    sessions = (runs.where(F.col("ended_at").isNotNull() & F.col("atype").isNotNull() & (F.col("n") >= min_samples))
                .select("user_id", F.col("atype").alias("event_type"), F.col("first_ts").alias("start_time"),
                        F.col("ended_at").alias("emitted_at"), F.col("n").cast("int").alias("duration_minutes"),
                        session_metadata(F.col("first_cat"), F.col("first_title")).alias("metadata")))
    still_open = runs.where(F.col("ended_at").isNull()).select(
        "user_id", "last.sample_id", "last.ts", "atype", F.col("n").alias("w"), "first_ts", "first_title", "first_cat")
    return sessions, still_open


def make_batch_function(sink: str, late_sink: str, state: str, delay: timedelta = timedelta(days=4),
                        min_samples: int = C.MIN_SESSION_SAMPLES):
    """The ``foreachBatch`` function folding each micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select("sample_id", "user_id", "ts", "window_title").dropDuplicates(["sample_id"])
        prev = _latest_version(spark, state, batch_id)
        if prev is None:
            pending = spark.createDataFrame([], SAMPLE_SCHEMA)
            open_runs = spark.createDataFrame([], OPEN_SCHEMA)
            newest = last_id = None
        else:
            base = f"{state}/v={prev}"
            pending = spark.read.parquet(f"{base}/pending")
            open_runs = spark.read.parquet(f"{base}/open_runs")
            newest, last_id = spark.read.parquet(f"{base}/meta").first()
        if newest is not None:
            # Samples of earlier ids are redelivered; those folded or found late before are done with.
            arrived = arrived.where((F.col("sample_id") > last_id) | (F.col("ts") > ts_lit(newest - delay)))
        judged = with_lateness(arrived, newest, delay).persist()
        judged.where("late").drop("late").write.mode("overwrite").parquet(f"{late_sink}/batch={batch_id}")
        top, top_id = judged.agg(F.max("ts"), F.max("sample_id")).first()
        newest = max((x for x in (newest, top) if x is not None), default=None)
        last_id = max((x for x in (last_id, top_id) if x is not None), default=None)
        # Pending samples are bounded by the delay; the fold and the new
        # pending table both read them, so they are kept.
        pool = pending.unionByName(judged.where("not late").drop("late")).dropDuplicates(["sample_id"]).persist()
        is_ready = F.lit(False) if newest is None else F.col("ts") <= ts_lit(newest - delay)
        sessions, still_open = fold_ready(pool.where(is_ready), open_runs, min_samples)
        sessions.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        out = f"{state}/v={batch_id}"
        pool.where(~is_ready).write.mode("overwrite").parquet(f"{out}/pending")
        still_open.write.mode("overwrite").parquet(f"{out}/open_runs")
        spark.createDataFrame([(newest, last_id)], META_SCHEMA).write.mode("overwrite").parquet(f"{out}/meta")
        path, fs = _fs(spark, f"{out}/{COMMIT_MARK}")
        fs.create(path, True).close()
        pool.unpersist()
        judged.unpersist()

    return run


def run_sessionize(spark: SparkSession, source: str, sink: str, late_sink: str, checkpoint: str, state: str,
                   delay: timedelta = timedelta(days=4), max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> None:
    """Process all samples that have arrived in folder ``source`` into the
    session sink and the table of late samples, then stop."""
    reader = spark.readStream.schema(SAMPLE_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream.foreachBatch(make_batch_function(sink, late_sink, state, delay))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """All rows of a session sink or a table of late samples."""
    return spark.read.parquet(sink).drop("batch")
