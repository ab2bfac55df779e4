-- Mean focus per day index (0 = first day of the week) and local hour, dense grid.
WITH g AS (SELECT p.user_id, d.d AS day_index, h.h AS hour FROM profiles p, range(0, 7) d(d), range(0, 24) h(h)),
a AS (SELECT user_id, local_date - DATE '{week_start}' AS day_index, hour, AVG(focus_score) AS f FROM {ev}
      WHERE local_date >= DATE '{week_start}' AND focus_score IS NOT NULL GROUP BY ALL)
SELECT g.user_id, CAST(g.day_index AS INTEGER) AS day_index, CAST(g.hour AS INTEGER) AS hour, round(a.f, 2) AS avg_focus
FROM g LEFT JOIN a ON a.user_id = g.user_id AND a.day_index = g.day_index AND a.hour = g.hour
