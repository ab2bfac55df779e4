-- Today's minutes per class and mean focus.
WITH a AS (SELECT user_id,
  SUM(CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END) AS p,
  SUM(CASE WHEN class = 'Neutral' THEN duration_minutes ELSE 0 END) AS n,
  SUM(CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END) AS w, AVG(focus_score) AS f
  FROM {ev} WHERE local_date = DATE '{today}' GROUP BY user_id)
SELECT p.user_id, CAST(COALESCE(a.p, 0) AS BIGINT) AS productive_minutes, CAST(COALESCE(a.n, 0) AS BIGINT) AS neutral_minutes,
  CAST(COALESCE(a.w, 0) AS BIGINT) AS waste_minutes, round(a.f, 2) AS avg_focus
FROM profiles p LEFT JOIN a ON a.user_id = p.user_id
