-- Lookback, row count and feature column names per user.
WITH f AS (SELECT user_id, COUNT(*) AS n FROM {q:feature_frame} ff GROUP BY user_id)
SELECT p.user_id, 60 AS lookback_days, CAST(COALESCE(f.n, 0) AS BIGINT) AS row_count,
  CASE WHEN COALESCE(f.n, 0) > 0 THEN ['start_time', 'event_type', 'duration_minutes', 'focus_score', 'hour', 'weekday',
    'is_productive', 'is_waste', 'break_minutes', 'app_switch'] ELSE [] END AS columns
FROM profiles p LEFT JOIN f ON f.user_id = p.user_id
