-- Local hour, last three hours' class minutes, mean focus and regime.
WITH r AS (SELECT user_id, SUM(CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END) AS p,
             SUM(CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END) AS w,
             SUM(CASE WHEN class = 'Neutral' THEN duration_minutes ELSE 0 END) AS n, AVG(focus_score) AS f
           FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 3 HOUR GROUP BY user_id)
SELECT p.user_id, CAST(hour((TIMESTAMP '{as_of}' AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') AS INTEGER) AS hour,
  CAST(COALESCE(r.p, 0) AS BIGINT) AS productive_minutes, CAST(COALESCE(r.w, 0) AS BIGINT) AS waste_minutes,
  CAST(COALESCE(r.n, 0) AS BIGINT) AS neutral_minutes, round(r.f, 2) AS avg_focus, g.regime_label AS regime
FROM profiles p LEFT JOIN r ON r.user_id = p.user_id LEFT JOIN {q:detect_regime} g ON g.user_id = p.user_id
