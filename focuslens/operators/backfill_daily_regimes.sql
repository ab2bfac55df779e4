-- Regime of every user as of 18:00 UTC on each day from 2024-01-08 to the reporting date, stated naively:
-- every (day, event) pair inside that day's 42-day lookback.
-- Rounding is half up on the decimal value.
WITH days AS (SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL 18 HOUR AS t
              FROM range(DATE '2024-01-08', CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
e AS (SELECT d.as_of_date, x.* FROM days d JOIN {ev_all} x ON x.start_time <= d.t AND x.start_time >= d.t - INTERVAL 42 DAY),
dd AS (SELECT as_of_date, user_id, local_date,
         SUM(CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END) AS prod,
         SUM(CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END) AS waste FROM e GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of_date, user_id ORDER BY local_date) AS rk,
        COUNT(*) OVER (PARTITION BY as_of_date, user_id) AS n FROM dd),
s AS (SELECT as_of_date, user_id, MAX(n) AS n,
        AVG(prod) FILTER (WHERE rk <= greatest(7, n // 2)) AS mb, AVG(prod) FILTER (WHERE rk > n - 7) AS mr,
        AVG(waste) FILTER (WHERE rk <= greatest(7, n // 2)) AS wb, AVG(waste) FILTER (WHERE rk > n - 7) AS wr,
        stddev_pop(prod) FILTER (WHERE rk <= greatest(7, n // 2)) AS sd FROM r GROUP BY ALL),
c AS (SELECT as_of_date, user_id, COUNT(*) AS cnt, COALESCE(AVG(focus_score), 0.0) AS focus FROM e GROUP BY ALL),
j AS (SELECT d.as_of_date, p.user_id, COALESCE(c.cnt, 0) AS cnt, c.focus, s.n, s.mb, s.mr, s.wb, s.wr,
        CASE WHEN s.sd > 1e-6 THEN s.sd ELSE 1.0 END AS sigma, s.mr - s.mb AS change
      FROM days d CROSS JOIN profiles p
      LEFT JOIN c ON c.user_id = p.user_id AND c.as_of_date = d.as_of_date
      LEFT JOIN s ON s.user_id = p.user_id AND s.as_of_date = d.as_of_date),
l AS (SELECT *, CASE WHEN cnt < 8 OR n < 8 THEN 'insufficient_data'
                     WHEN change < -0.6 * sigma AND wr - wb > 15 THEN 'burnout'
                     WHEN change > 0.6 * sigma AND focus >= 7 THEN 'exam' ELSE 'normal' END AS lab FROM j)
SELECT user_id, lab AS regime_label,
  CASE WHEN lab = 'insufficient_data' THEN 0.0 WHEN lab IN ('burnout', 'exam')
       THEN CAST(round(CAST(least(0.95, 0.55 + abs(change) / greatest(30.0, sigma)) AS DECIMAL(38, 12)), 3) AS DOUBLE) ELSE 0.5 END AS regime_score,
  CAST(cnt AS BIGINT) AS event_count, CAST(CASE WHEN cnt < 8 THEN NULL ELSE n END AS INTEGER) AS days_observed,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(mb AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS baseline_productive_mean,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(mr AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS recent_productive_mean,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(wb AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS baseline_waste_mean,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(wr AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS recent_waste_mean,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(focus AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS avg_focus,
  CASE WHEN lab <> 'insufficient_data' THEN CAST(round(CAST(1.0 / (1.0 + exp(-change / sigma)) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS change_score,
  as_of_date
FROM l
