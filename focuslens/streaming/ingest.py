"""Continuous event ingest over arriving payload files.

Two streaming queries read the same payload source: one appends accepted
events to a Parquet file sink, the other appends rejects to a quarantine
sink.  Validation is deterministic and both sinks are checkpointed file
sinks, so a stopped stream resumes from its checkpoint without losing or
repeating a payload.  There is no watermark: late events are accepted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.sources.ingest import EVENT_COLUMNS, validate_event_bodies
from focuslens.sources.snapshots import STREAMED_IDS

PAYLOAD_SCHEMA = "payload_id bigint, user_id bigint, received_at timestamp_ntz, body string"


def payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """Payload files arriving in folder ``path`` (optionally only names
    matching ``glob``), oldest first."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_ingest(stream: DataFrame, events_path: str, quarantine_path: str, checkpoint: str, as_of: datetime,
                 tz: str = C.DEFAULT_TZ, available_now: bool = True):
    """Start the two sink queries; returns them (await or stop as needed).

    The event of payload n gets the id ``STREAMED_IDS + n``, also when a stopped
    stream is started again. Appends in batches number theirs below, so the rows
    of both can stand in one table. They need folders of their own, as a reader
    finds only the stream's files in the folder of a stream.
    """
    v = validate_event_bodies(stream, as_of, tz)
    ok = v.where(F.col("reason").isNull()).select((F.col("payload_id") + STREAMED_IDS).alias("event_id"),
                                                  "payload_id", "user_id", *EVENT_COLUMNS,
                                                  F.to_date("start_time").alias("event_date"))
    bad = v.where(F.col("reason").isNotNull()).select("payload_id", "user_id", "body", "reason")

    def sink(df, path, name, partition=None):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").outputMode("append"))
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return [sink(ok, events_path, "events", "event_date"), sink(bad, quarantine_path, "quarantine")]


def run_ingest_once(spark: SparkSession, source: str, events_path: str, quarantine_path: str, checkpoint: str,
                    as_of: datetime, tz: str = C.DEFAULT_TZ, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> None:
    """Process everything that has arrived, then stop."""
    for q in start_ingest(payload_stream(spark, source, max_files_per_trigger, glob), events_path, quarantine_path,
                          checkpoint, as_of, tz):
        q.awaitTermination()
