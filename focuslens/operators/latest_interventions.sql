-- Ranks among each user's newest 500 logs and newest 1,000 rewarded logs.
WITH a AS (SELECT user_id, log_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) AS r FROM interventions),
b AS (SELECT user_id, log_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) AS r
      FROM interventions WHERE reward IS NOT NULL)
SELECT i.user_id, i.log_id, CAST(CASE WHEN a.r <= 500 THEN a.r END AS INTEGER) AS rank_all,
  CAST(CASE WHEN b.r <= 1000 THEN b.r END AS INTEGER) AS rank_rewarded
FROM interventions i JOIN a USING (user_id, log_id) LEFT JOIN b USING (user_id, log_id)
WHERE a.r <= 500 OR b.r <= 1000
