"""Upkeep of the stored tables: removal of resent events, and export per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from focuslens.operators.timeline import ROWS_PER_TASK


def distinct_events(ev: DataFrame) -> DataFrame:
    """Events without copies, and how many copies of each were taken out.

    A client that gets no answer in time stores its event again, which gives the
    copy an event_id of its own. Events are copies if all other columns are
    equal, nulls included; the one with the smallest event_id stays.
    """
    content = [c for c in ev.columns if c != "event_id"]
    kept = ev.groupBy(*content).agg(F.min("event_id").alias("event_id"), (F.count("*") - 1).alias("copies_removed"))
    return kept.select(*ev.columns, "copies_removed")


def removed_copies(ev: DataFrame, kept: DataFrame) -> DataFrame:
    """(event_id, kept_event_id) of the events that ``distinct_events`` took out."""
    content = [c for c in ev.columns if c != "event_id"]
    copied = kept.where(F.col("copies_removed") > 0).select(
        F.col("event_id").alias("kept_event_id"), *[F.col(c).alias(f"kept_{c}") for c in content])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in content])
    return ev.join(copied, same & (F.col("event_id") != F.col("kept_event_id"))).select("event_id", "kept_event_id")


# Times in exported JSON: UTC with microseconds. Nulls are written, not left out.
EXPORT_FORMAT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC", "dateFormat": "yyyy-MM-dd"}


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows with those of each user in one task, or, for a very busy account, in
    slices by ``record_id`` that are no larger than the rows of a task."""
    users = rows.groupBy("user_id").count()
    # At most one user per ROWS_PER_TASK rows is busy, so this table stays small.
    busy = users.where(F.col("count") > ROWS_PER_TASK).select("user_id", F.ceil(F.col("count") / ROWS_PER_TASK).alias("slices"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    sliced = rows.join(F.broadcast(busy), "user_id", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.hash("record_id"), F.col("slices")), F.lit(0)))
    return sliced.drop("slices").repartition(tasks, "user_id", "slice")


def user_records(tables: dict[str, DataFrame]) -> DataFrame:
    """(user_id, section, record_id, record) for every row of ``tables``.

    ``section`` is the table's name, ``record_id`` the value of its first column
    and ``record`` a JSON object with all its columns. Redelivered window samples,
    which are equal rows, are one record. All rows are moved and sorted once, as
    they are stored; they become text, which is several times larger, after that.
    """
    parts = [table.select(F.col("user_id").cast("long").alias("user_id"), F.lit(name).alias("section"),
                          F.col(table.columns[0]).cast("long").alias("record_id"),
                          F.struct(*[F.col(c) for c in table.columns]).alias(f"row_{name}"))
             for name, table in tables.items()]
    rows = _gathered(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
    copies = Window.partitionBy("user_id", "slice", "section", "record_id").orderBy("record_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where("section != 'focus_samples' or copy = 1")
    record = F.coalesce(*[F.to_json(f"row_{name}", EXPORT_FORMAT) for name in tables])
    return rows.select("user_id", "section", "record_id", record.alias("record"))


def write_user_files(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write records as JSON lines in one folder per user."""
    line = F.concat(F.lit('{"section":"'), "section", F.lit('","record_id":'), F.coalesce(F.col("record_id").cast("string"), F.lit("null")),
                    F.lit(',"record":'), "record", F.lit("}"))
    records.select("user_id", line.alias("value")).write.partitionBy("user_id").text(path, compression=compression)


def read_user_files(spark: SparkSession, path: str) -> DataFrame:
    """The records that ``write_user_files`` wrote."""
    lines = spark.read.schema("value string, user_id long").text(path)
    start = ',"record":'
    head = F.substring_index("value", start, 1)
    return lines.select(
        "user_id", F.regexp_extract(head, '"section":"([^"]*)"', 1).alias("section"),
        F.substring_index(head, ":", -1).try_cast("long").alias("record_id"),
        F.substring("value", F.length(head) + len(start) + 1, F.length("value") - F.length(head) - len(start) - 1).alias("record"))
