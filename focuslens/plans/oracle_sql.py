"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``focuslens/operators/<query>.sql`` file states one query over the
tables as views under their own names.  Placeholders: ``{as_of}`` (UTC
reporting instant), ``{today}`` and ``{week_start}`` (local dates), ``{ev}``
(events up to the instant with local time, parsed metadata and class) and
``{ev_all}`` (every event, same columns); ``{q:<name>}`` inlines another
query's statement as a subquery.  The tests compare the Spark
queries with these statements.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from focuslens import config as C
from focuslens.functions.core import week_bounds

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"

# Python's str.strip white space, for RE2.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

_EVENTS = """(SELECT *, CASE
    WHEN lower(regexp_replace(json_extract_string(mj, '$.classification'), '^{ws}+|{ws}+$', '', 'g')) = 'productive' THEN 'Productive'
    WHEN lower(regexp_replace(json_extract_string(mj, '$.classification'), '^{ws}+|{ws}+$', '', 'g')) = 'waste' THEN 'Waste'
    WHEN lower(regexp_replace(json_extract_string(mj, '$.classification'), '^{ws}+|{ws}+$', '', 'g')) = 'neutral' THEN 'Neutral'
    WHEN lower(event_type) LIKE '%deep work%' OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%'
      OR lower(event_type) LIKE '%leetcode%' OR lower(event_type) LIKE '%neetcode%' THEN 'Productive'
    WHEN lower(event_type) LIKE '%waste%' THEN 'Waste' ELSE 'Neutral' END AS class
  FROM (SELECT e.*, (e.start_time AT TIME ZONE 'UTC') AT TIME ZONE '{tz}' AS local_time,
          CAST((e.start_time AT TIME ZONE 'UTC') AT TIME ZONE '{tz}' AS DATE) AS local_date,
          CAST(hour((e.start_time AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') AS INTEGER) AS hour,
          CAST(isodow((e.start_time AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') - 1 AS INTEGER) AS weekday,
          CASE WHEN json_type(try_cast(e.metadata AS JSON)) = 'OBJECT' THEN try_cast(e.metadata AS JSON) END AS mj
        FROM activity_events e {where}))"""


def _fill(text: str, **values: str) -> str:
    """Substitute ``{key}`` placeholders (regex braces are left alone)."""
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    return text


def load(name: str, as_of: datetime = C.REPORT_AS_OF, tz: str = C.DEFAULT_TZ) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, today, _ = week_bounds(as_of, tz)
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    for other in names():
        if "{q:" + other + "}" in text:
            text = text.replace("{q:" + other + "}", "(" + load(other, as_of, tz) + ")")
    ev = _fill(_EVENTS, ws=_WS, tz=tz, where=f"WHERE e.start_time <= TIMESTAMP '{stamp}'")
    ev_all = _fill(_EVENTS, ws=_WS, tz=tz, where="")
    return _fill(text, ev=ev, ev_all=ev_all, as_of=stamp, tz=tz, today=today.isoformat(),
                 week_start=first.isoformat())


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def all_sql(as_of: datetime = C.REPORT_AS_OF, tz: str = C.DEFAULT_TZ) -> dict[str, str]:
    return {n: load(n, as_of, tz) for n in names()}
