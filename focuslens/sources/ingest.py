"""Validation of raw posted bodies into typed rows, with reasons for rejects.

Bodies are parsed once into a VARIANT, which keeps each field's JSON type, so
"45", 45 and 45.0 can be told apart from 45.5 or "abc" without Python.
Each validator returns one row per input with the typed fields and a
``reason`` that is null exactly for accepted rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslens import config as C
from focuslens.functions.core import strip_ws, ts_lit

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Numbers written without an exponent.
_PLAIN = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*)$"
_END = "end of the posted body"
_INTEGRAL_TEXT = r"^-?[0-9]+(\.0*)?$"
_ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
        r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")
_OFFSET = r"(?<=:.{2,15})(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"

EVENT_COLUMNS = ["event_type", "start_time", "duration_minutes", "focus_score", "metadata"]


def _parsed(df: DataFrame, body: str, fields: list[str], json_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse the body once and extract, per field, its JSON type (``_k_<f>``:
    null when absent, 'VOID' for JSON null) and its text (``_t_<f>``), and
    for ``json_fields`` its JSON text (``_j_<f>``).  Each is its own column,
    so later rules read them without parsing the body again.

    The body is parsed as the first of two elements of an array, as the parser
    would otherwise ignore text after the object. Of a repeated key, the last
    value counts; the parser has to be told so by a setting."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    item = lambda i, kind: F.try_variant_get(items, f"$[{i}]", kind)
    df = df.withColumn("_v", F.when(item(1, "string") == _END, item(0, "variant")))
    cols = [F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_obj")]
    for f in fields:
        cols += [F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{f}", "variant")).alias(f"_k_{f}"),
                 F.try_variant_get(F.col("_v"), f"$.{f}", "string").alias(f"_t_{f}")]
    for f in json_fields:
        cols.append(F.to_json(F.try_variant_get(F.col("_v"), f"$.{f}", "variant")).alias(f"_j_{f}"))
    return df.select("*", *cols).drop("_v")


def _k(f: str) -> Column:
    return F.col(f"_k_{f}")


def _t(f: str) -> Column:
    return F.col(f"_t_{f}")


def _integral(f: str) -> tuple[Column, Column]:
    """(ok, value) for an integer given as a number or numeric text."""
    looks = (_k(f).rlike(_PLAIN) | (_k(f) == "STRING")) & _t(f).rlike(_INTEGRAL_TEXT)
    value = F.regexp_extract(_t(f), r"^(-?[0-9]+)", 1).try_cast("int")
    return looks & value.isNotNull(), value


def _finite(f: str) -> tuple[Column, Column]:
    """(ok, value) for a finite number given as a number or numeric text."""
    value = _t(f).try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    text_ok = (_k(f) == "STRING") & _t(f).rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")
    return (_k(f).rlike(_NUMERIC) | text_ok) & finite, value


def _iso_to_utc(text: Column, tz: str) -> Column:
    """ISO 8601 text → UTC timestamp_ntz; an offset converts, none means ``tz``."""
    t = F.regexp_replace(text, " ", "T")
    off = F.regexp_extract(t, _OFFSET, 1)
    wall = F.regexp_replace(t, _OFFSET, "").try_cast("timestamp_ntz")
    sign = F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(off, r"[^0-9]", "")
    minutes = sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.coalesce(
        F.nullif(F.substring(digits, 3, 2), F.lit("")).cast("int"), F.lit(0)))
    with_offset = F.timestamp_add("MINUTE", -minutes, wall)
    return (F.when(~text.rlike(_ISO), F.lit(None))
            .when(off.isin("Z", "z"), wall)
            .when(off != "", with_offset)
            .otherwise(F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)))


_EVENT_FIELDS = ["event_type", "duration_minutes", "start_time", "focus_score", "metadata"]


def validate_event_bodies(df: DataFrame, as_of: datetime, tz: str = C.DEFAULT_TZ, body: str = "body") -> DataFrame:
    """Add the five event fields and ``reason`` (null when accepted)."""
    p = _parsed(df, body, _EVENT_FIELDS, ("metadata",))
    p = p.withColumn("_et", strip_ws(_t("event_type"))).withColumn("_st", _iso_to_utc(_t("start_time"), tz))
    dur_ok, dur = _integral("duration_minutes")
    fs_ok, fs = _integral("focus_score")
    p = p.withColumn("_dur_ok", dur_ok).withColumn("_dur", dur).withColumn("_fs_ok", fs_ok).withColumn("_fs", fs)
    et, st = F.col("_et"), F.col("_st")
    reason = (F.when(~F.col("_obj"), "body is not a JSON object")
              .when(_k("event_type").isNull() | ~(_k("event_type").rlike(_NUMERIC) | (_k("event_type") == "STRING")),
                    "event_type missing or not text")
              .when(et == "", "event_type blank")
              .when(F.length(et) > 100, "event_type longer than 100 characters")
              .when(~F.col("_dur_ok"), "duration_minutes missing or not an integer")
              .when(_k("start_time").isNotNull() & ((_k("start_time") != "STRING") | st.isNull()),
                    "start_time not ISO 8601")
              .when(_k("focus_score").isNotNull() & (_k("focus_score") != "VOID") & ~F.col("_fs_ok"),
                    "focus_score not an integer")
              .when(_k("metadata").isNotNull() & ~_k("metadata").startswith("OBJECT"), "metadata not a JSON object"))
    out = p.select(
        *df.columns,
        et.alias("event_type"),
        F.when(_k("start_time").isNull(), ts_lit(as_of)).otherwise(st).alias("start_time"),
        F.col("_dur").alias("duration_minutes"),
        F.when(F.col("_fs_ok"), F.col("_fs")).cast("int").alias("focus_score"),
        F.when(_k("metadata").isNull(), F.lit("{}")).otherwise(F.col("_j_metadata")).alias("metadata"),
        reason.alias("reason"))
    return out


_DECISION_FIELDS = ["action", "context", "predicted_uplift", "reward", "accepted", "notes"]


def validate_decision_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the action-log fields and ``reason`` (null when accepted)."""
    p = _parsed(df, body, _DECISION_FIELDS, ("context",)).withColumn("_action", strip_ws(_t("action")))
    up_ok, up = _finite("predicted_uplift")
    rw_ok, rw = _finite("reward")
    p = p.withColumn("_up_ok", up_ok).withColumn("_up", up).withColumn("_rw_ok", rw_ok).withColumn("_rw", rw)
    action = F.col("_action")
    reason = (F.when(~F.col("_obj"), "body is not a JSON object")
              .when(_k("action").isNull() | ~(_k("action").rlike(_NUMERIC) | (_k("action") == "STRING")),
                    "action missing or not text")
              .when(action == "", "action blank")
              .when(_k("context").isNotNull() & (_k("context") != "VOID") & ~_k("context").startswith("OBJECT"),
                    "context not an object")
              .when(_k("predicted_uplift").isNotNull() & ~F.col("_up_ok"), "predicted_uplift not a finite number")
              .when(_k("reward").isNotNull() & (_k("reward") != "VOID") & ~F.col("_rw_ok"),
                    "reward not a finite number")
              .when(_k("accepted").isNotNull() & (_k("accepted") != "BOOLEAN"), "accepted not a boolean")
              .when(_k("notes").isNotNull() & (_k("notes") != "STRING"), "notes not text"))
    return p.select(
        *df.columns, action.alias("action"),
        F.when(_k("context").isNull() | (_k("context") == "VOID"), F.lit("{}")).otherwise(F.col("_j_context"))
        .alias("context"),
        F.when(_k("predicted_uplift").isNull(), F.lit(0.0)).otherwise(F.col("_up")).alias("predicted_uplift"),
        F.when(F.col("_rw_ok"), F.col("_rw")).alias("reward"),
        F.when(_k("accepted").isNull(), F.lit(True)).otherwise(_t("accepted").try_cast("boolean")).alias("accepted"),
        F.when(_k("notes").isNull(), F.lit("")).otherwise(_t("notes")).alias("notes"),
        reason.alias("reason"))


def accepted_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select("payload_id", "user_id", *EVENT_COLUMNS)


def rejected(validated: DataFrame, key: str, body: str = "body") -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(key, "user_id", body, "reason")


def events_for_table(accepted: DataFrame) -> DataFrame:
    """Accepted rows shaped like the event table, with the UTC date partition."""
    return accepted.select("user_id", *EVENT_COLUMNS, F.to_date("start_time").alias("event_date"))
