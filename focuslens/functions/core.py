"""Rounding, white space, metadata parsing and time helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of the activity metadata object that operators read.
METADATA_SCHEMA = ("struct<classification:string, app:string, raw_title:string, context:string, "
                   "platform:string, trigger:string, raw_text:string>")

# White space as Python's str.strip sees it: Unicode white space plus the
# four ASCII separator controls.
_WS = r"[\s\x{1c}-\x{1f}]"


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero. Rounding to twelve places first puts values
    that arithmetic has moved off a tie back on it."""
    return F.round(F.round(F.col(col) if isinstance(col, str) else col, 12), places)


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (any Unicode space), like Python's strip."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def clamp(col: Column, low: float, high: float) -> Column:
    """Clamp that keeps nulls null (``least``/``greatest`` would skip them)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(low)), F.lit(high)))


def parse_metadata(col: Column | str = "metadata") -> Column:
    """Parse the metadata JSON text once into a struct of the keys we read.

    Text that is not a JSON object gives all-null fields, JSON nulls are null,
    numbers come back as their text and repeated keys keep the last value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, METADATA_SCHEMA)


def local_time(ts: Column, tz: str) -> Column:
    """UTC wall-clock timestamp_ntz → wall clock in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def ts_lit(value: datetime) -> Column:
    """A timestamp_ntz literal."""
    return F.expr(f"timestamp_ntz'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def local_of(as_of: datetime, tz: str) -> datetime:
    """Local wall clock (naive) of the UTC instant ``as_of``."""
    return as_of.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def utc_of_local(local: datetime, tz: str) -> datetime:
    """UTC wall clock (naive) of a local wall-clock time in ``tz``."""
    return local.replace(tzinfo=ZoneInfo(tz)).astimezone(ZoneInfo("UTC")).replace(tzinfo=None)


def local_today(as_of: datetime, tz: str) -> date:
    return local_of(as_of, tz).date()


def local_day_start_utc(day: date, tz: str) -> datetime:
    """UTC instant at which local ``day`` begins (used for scan pushdown)."""
    return utc_of_local(datetime(day.year, day.month, day.day), tz)


def week_bounds(as_of: datetime, tz: str, days: int = 7) -> tuple[date, date, datetime]:
    """First and last local date of the week ending today, and the UTC start."""
    today = local_today(as_of, tz)
    first = today - timedelta(days=days - 1)
    return first, today, local_day_start_utc(first, tz)
