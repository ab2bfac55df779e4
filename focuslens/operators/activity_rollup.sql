-- Week minutes, sessions and last local start per (label, app, class).
SELECT user_id,
  COALESCE(NULLIF(json_extract_string(mj, '$.raw_title'), ''), NULLIF(event_type, ''), 'Unknown Activity') AS label,
  COALESCE(NULLIF(json_extract_string(mj, '$.app'), ''), 'Unknown') AS app, class,
  CAST(SUM(duration_minutes) AS BIGINT) AS minutes, CAST(COUNT(*) AS BIGINT) AS sessions, MAX(local_time) AS last_seen
FROM {ev} WHERE local_date >= DATE '{week_start}' GROUP BY ALL
