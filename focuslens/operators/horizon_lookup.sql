-- Hour-of-day focus history for each of the next 24 local hours.
WITH f AS (SELECT user_id, hour, COUNT(*) AS support, AVG(focus_score) AS m FROM {q:feature_frame} ff
           WHERE focus_score IS NOT NULL GROUP BY ALL),
s AS (SELECT p.user_id, st.step, ((TIMESTAMP '{as_of}' AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') + st.step * INTERVAL 1 HOUR AS ts_local
      FROM profiles p, range(1, 25) st(step))
SELECT s.user_id, CAST(s.step AS INTEGER) AS step, s.ts_local, CAST(hour(s.ts_local) AS INTEGER) AS hour,
  CAST(COALESCE(f.support, 0) AS BIGINT) AS support, f.m AS mean_focus
FROM s LEFT JOIN f ON f.user_id = s.user_id AND f.hour = hour(s.ts_local)
