-- Recent week against the risk baseline: z-score of productive minutes and waste growth.
WITH d AS (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY local_date) AS rk,
             COUNT(*) OVER (PARTITION BY user_id) AS n FROM {q:daily_minutes} d),
s AS (SELECT user_id, MAX(n) AS n,
        AVG(flag_productive_minutes) FILTER (WHERE rk > n - 7) AS rp,
        AVG(flag_productive_minutes) FILTER (WHERE rk <= n - 7 AND rk > n - 28) AS bp,
        stddev_pop(flag_productive_minutes) FILTER (WHERE rk <= n - 7 AND rk > n - 28) AS sd,
        AVG(flag_waste_minutes) FILTER (WHERE rk > n - 7) AS rw,
        AVG(flag_waste_minutes) FILTER (WHERE rk <= n - 7 AND rk > n - 28) AS bw FROM d GROUP BY user_id),
z AS (SELECT *, CASE WHEN sd = 0 THEN 0.0 ELSE (rp - bp) / sd END AS z,
        CASE WHEN bw > 0 THEN 100.0 * (rw - bw) / bw ELSE 0.0 END AS delta FROM s)
SELECT p.user_id, CASE WHEN COALESCE(z.n, 0) >= 8 THEN 'ok' ELSE 'insufficient_data' END AS status,
  CASE WHEN COALESCE(z.n, 0) < 8 THEN NULL WHEN z.z <= -1.5 OR z.delta >= 35 THEN 'high'
       WHEN z.z <= -0.75 OR z.delta >= 20 THEN 'medium' ELSE 'normal' END AS risk_level,
  CASE WHEN COALESCE(z.n, 0) >= 8 THEN round(z.z, 2) END AS productive_z,
  CASE WHEN COALESCE(z.n, 0) >= 8 THEN round(z.delta, 2) END AS waste_delta_pct,
  CASE WHEN COALESCE(z.n, 0) >= 8 THEN round(z.rp, 1) END AS recent_productive_mean,
  CASE WHEN COALESCE(z.n, 0) >= 8 THEN round(z.bp, 1) END AS baseline_productive_mean
FROM profiles p LEFT JOIN z ON z.user_id = p.user_id
