-- Exact hourly focus quantiles for the next 24 local hours, with overall fallback.
WITH f AS (SELECT user_id, hour, CAST(focus_score AS DOUBLE) AS x FROM {q:feature_frame} ff WHERE focus_score IS NOT NULL),
h AS (SELECT user_id, hour, COUNT(*) AS n, quantile_cont(x, [0.1, 0.5, 0.9]) AS q FROM f GROUP BY ALL),
a AS (SELECT user_id, quantile_cont(x, [0.1, 0.5, 0.9]) AS q FROM f GROUP BY ALL),
s AS (SELECT a.user_id, st.step, ((TIMESTAMP '{as_of}' AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') + st.step * INTERVAL 1 HOUR AS ts_local
      FROM a, range(1, 25) st(step)),
j AS (SELECT s.*, CAST(hour(s.ts_local) AS INTEGER) AS hour FROM s)
SELECT j.user_id, CAST(j.step AS INTEGER) AS step, j.ts_local, j.hour,
  round(CASE WHEN COALESCE(h.n, 0) >= 5 THEN h.q[1] ELSE a.q[1] END, 2) AS p10,
  round(CASE WHEN COALESCE(h.n, 0) >= 5 THEN h.q[2] ELSE a.q[2] END, 2) AS p50,
  round(CASE WHEN COALESCE(h.n, 0) >= 5 THEN h.q[3] ELSE a.q[3] END, 2) AS p90,
  CAST(COALESCE(h.n, 0) AS INTEGER) AS support, round(least(0.95, 0.45 + COALESCE(h.n, 0) / 20.0), 2) AS confidence
FROM j JOIN a ON a.user_id = j.user_id LEFT JOIN h ON h.user_id = j.user_id AND h.hour = j.hour
