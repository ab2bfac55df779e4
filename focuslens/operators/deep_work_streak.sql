-- Consecutive deep-work days ending today.
WITH d AS (SELECT DISTINCT user_id, local_date FROM {ev} WHERE lower(event_type) LIKE '%deep work%'),
r AS (SELECT user_id, local_date, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY local_date DESC) AS rn FROM d),
s AS (SELECT user_id, COUNT(*) FILTER (WHERE DATE '{today}' - local_date = rn - 1) AS n FROM r GROUP BY user_id)
SELECT p.user_id, CAST(COALESCE(s.n, 0) AS INTEGER) AS streak_days FROM profiles p LEFT JOIN s ON s.user_id = p.user_id
