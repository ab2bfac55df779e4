"""Event text and activity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from focuslens.functions.core import strip_ws


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def event_text(event_type: Column, meta: Column, metadata_text: Column) -> Column:
    """Type, stripped raw title, app and context, then the metadata text as
    stored; empty and absent pieces skipped, joined with ' | '."""
    return F.concat_ws(
        " | ",
        _nonempty(event_type),
        _nonempty(strip_ws(meta["raw_title"])),
        _nonempty(strip_ws(meta["app"])),
        _nonempty(strip_ws(meta["context"])),
        _nonempty(metadata_text),
    )


def graph_label(event_type: Column, meta: Column) -> Column:
    """Stripped raw title, else type, else 'Unknown'; at most 255 characters."""
    label = F.coalesce(_nonempty(strip_ws(meta["raw_title"])), _nonempty(event_type), F.lit("Unknown"))
    return F.substring(label, 1, 255)


def _string(meta: Column, metadata_text: Column, key: str) -> Column:
    """A metadata value if it is a JSON string, else null. Only values that
    look like another type are looked up again in the text."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(metadata_text), f"$.{key}", "variant"))
    return F.when(~meta[key].rlike(r"^([-0-9\[{]|true$|false$)") | (kind == "STRING"), meta[key])


def rollup_label(event_type: Column, meta: Column, metadata_text: Column) -> Column:
    """Unstripped raw title, else type, else 'Unknown Activity'."""
    return F.coalesce(_nonempty(_string(meta, metadata_text, "raw_title")), _nonempty(event_type), F.lit("Unknown Activity"))


def rollup_app(meta: Column, metadata_text: Column) -> Column:
    return F.coalesce(_nonempty(_string(meta, metadata_text, "app")), F.lit("Unknown"))
