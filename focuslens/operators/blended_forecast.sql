-- Hour-of-day blended forecast for the next 24 local hours (rounding half up on the decimal value).
WITH e AS (SELECT *, CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END AS pm,
             CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END AS wm
           FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 45 DAY),
u AS (SELECT user_id, greatest(MAX(pm), 1) AS max_prod FROM e GROUP BY user_id),
h AS (SELECT user_id, hour, AVG(focus_score) AS fh, AVG(pm) AS ph, AVG(wm) AS wh, COUNT(*) AS support FROM e GROUP BY ALL),
s AS (SELECT u.user_id, u.max_prod, st.step, ((TIMESTAMP '{as_of}' AT TIME ZONE 'UTC') AT TIME ZONE '{tz}') + st.step * INTERVAL 1 HOUR AS ts_local
      FROM u, range(1, 25) st(step)),
j AS (SELECT s.*, CAST(hour(s.ts_local) AS INTEGER) AS hour, rf.recent_focus AS rec, h.fh, COALESCE(h.ph, 0.0) AS ph,
        COALESCE(h.wh, 0.0) AS wh, COALESCE(h.support, 0) AS support
      FROM s LEFT JOIN {q:recent_focus_mean} rf ON rf.user_id = s.user_id
      LEFT JOIN h ON h.user_id = s.user_id AND h.hour = hour(s.ts_local))
SELECT user_id, CAST(step AS INTEGER) AS step, ts_local, hour,
  CAST(round(CAST(least(10.0, greatest(0.0, 0.65 * COALESCE(fh, rec) + 0.35 * rec - least(1.5, wh / 40.0))) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS predicted_focus,
  CAST(round(CAST(ph / max_prod AS DECIMAL(38, 12)), 3) AS DOUBLE) AS productive_potential,
  CAST(round(CAST(least(1.0, wh / 60.0) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS waste_risk,
  CAST(round(CAST(least(0.95, 0.40 + support / 30.0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS confidence, CAST(support AS BIGINT) AS support
FROM j
