-- Per action, mean reward minus the overall mean over the newest 1,000 rewarded logs.
WITH r AS (SELECT i.* FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) AS rk
           FROM interventions WHERE reward IS NOT NULL) i WHERE rk <= 1000),
o AS (SELECT user_id, COUNT(*) AS n, AVG(reward) AS base FROM r GROUP BY user_id),
a AS (SELECT user_id, action, COUNT(*) AS t, AVG(reward) AS m FROM r GROUP BY ALL),
ok AS (SELECT s.user_id, s.action, o.base, COALESCE(a.t, 0) AS t, a.m FROM {q:action_space} s
       JOIN o ON o.user_id = s.user_id AND o.n >= 8 LEFT JOIN a ON a.user_id = s.user_id AND a.action = s.action),
u AS (SELECT *, CASE WHEN t = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * (m - base) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS up FROM ok)
SELECT user_id, 'ok' AS status, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY up DESC, action) AS INTEGER) AS rank,
  action, up AS uplift_pct, CASE WHEN t = 0 THEN 0.0 ELSE round(least(0.92, 0.35 + t / 60.0), 2) END AS confidence,
  CAST(t AS BIGINT) AS treated_count, CAST(round(CAST(base AS DECIMAL(38, 12)), 4) AS DOUBLE) AS baseline_reward FROM u
UNION ALL
SELECT p.user_id, 'insufficient_data', NULL, NULL, NULL, NULL, NULL, NULL FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = p.user_id AND o.n >= 8)
