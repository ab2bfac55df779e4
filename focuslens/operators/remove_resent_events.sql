-- One event of each set of equal events, with the number of its copies.
SELECT MIN(event_id) AS event_id, user_id, event_type, start_time, duration_minutes, focus_score, metadata,
  COUNT(*) - 1 AS copies_removed FROM activity_events
GROUP BY user_id, event_type, start_time, duration_minutes, focus_score, metadata
