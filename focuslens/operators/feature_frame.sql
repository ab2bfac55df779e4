-- Per-event features over the 60-day lookback, with gap and type switch from the previous event.
SELECT event_id, user_id, start_time, event_type, duration_minutes, focus_score, hour, weekday,
  (lower(event_type) LIKE '%deep work%' OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%'
   OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'productive') AS is_productive,
  (lower(event_type) LIKE '%waste%' OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'waste') AS is_waste,
  COALESCE(epoch_us(start_time - LAG(start_time) OVER w) / 60000000.0, 0.0) AS break_minutes,
  CASE WHEN LAG(event_type) OVER w IS NULL THEN 0 WHEN LAG(event_type) OVER w <> event_type THEN 1 ELSE 0 END AS app_switch
FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 60 DAY
WINDOW w AS (PARTITION BY user_id ORDER BY start_time, event_id)
