-- Recent week and the two baseline styles over observed days.
SELECT user_id, local_date, CAST(n AS INTEGER) AS n_days, rk > n - 7 AS is_recent,
  NOT (rk > n - 7) AND rk > n - 28 AS in_risk_baseline, rk <= greatest(7, n // 2) AS in_regime_baseline
FROM (SELECT user_id, local_date, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY local_date) AS rk,
        COUNT(*) OVER (PARTITION BY user_id) AS n FROM {q:daily_minutes} d)
