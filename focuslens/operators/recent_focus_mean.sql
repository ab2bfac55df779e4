-- Mean of the latest 24 focus scores in the 45-day lookback (6.0 when none).
WITH s AS (SELECT user_id, focus_score, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY start_time DESC, event_id DESC) AS rn
           FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 45 DAY AND focus_score IS NOT NULL),
a AS (SELECT user_id, AVG(focus_score) AS m, COUNT(*) AS c FROM s WHERE rn <= 24 GROUP BY user_id)
SELECT p.user_id, COALESCE(a.m, 6.0) AS recent_focus, CAST(COALESCE(a.c, 0) AS INTEGER) AS n_scores
FROM profiles p LEFT JOIN a ON a.user_id = p.user_id
