-- Week total and productive/waste percentages.
WITH a AS (SELECT user_id, SUM(duration_minutes) FILTER (WHERE class = 'Productive') AS p,
                  SUM(duration_minutes) FILTER (WHERE class = 'Waste') AS w, SUM(duration_minutes) AS t
           FROM {ev} WHERE local_date >= DATE '{week_start}' GROUP BY user_id)
SELECT p.user_id, CAST(COALESCE(a.t, 0) AS BIGINT) AS total_minutes,
  CASE WHEN COALESCE(a.t, 0) > 0 THEN round(100.0 * COALESCE(a.p, 0) / a.t, 1) ELSE 0.0 END AS productive_pct,
  CASE WHEN COALESCE(a.t, 0) > 0 THEN round(100.0 * COALESCE(a.w, 0) / a.t, 1) ELSE 0.0 END AS waste_pct
FROM profiles p LEFT JOIN a ON a.user_id = p.user_id
