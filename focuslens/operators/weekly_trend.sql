-- Daily mean focus and minutes of focused study work over the week, empty days kept.
WITH days AS (SELECT p.user_id, CAST(d AS DATE) AS local_date FROM profiles p,
                range(DATE '{week_start}', DATE '{today}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
a AS (SELECT user_id, local_date, AVG(focus_score) AS f, SUM(duration_minutes) AS m FROM {ev}
      WHERE local_date >= DATE '{week_start}' AND (lower(event_type) LIKE '%deep work%'
        OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%')
      GROUP BY user_id, local_date)
SELECT d.user_id, d.local_date, round(a.f, 2) AS avg_focus, CAST(COALESCE(a.m, 0) AS BIGINT) AS total_minutes
FROM days d LEFT JOIN a USING (user_id, local_date)
