-- Prompt data per user: class totals and the top three activities.
WITH w AS (SELECT user_id, SUM(minutes) FILTER (WHERE class = 'Productive') AS p, SUM(minutes) FILTER (WHERE class = 'Neutral') AS n,
             SUM(minutes) FILTER (WHERE class = 'Waste') AS w FROM {q:class_totals} c GROUP BY user_id),
t AS (SELECT user_id, list(json_object('label', label, 'classification', class, 'minutes', minutes) ORDER BY rank) AS acts
      FROM {q:top_activities} a WHERE rank <= 3 GROUP BY user_id)
SELECT p.user_id, CAST(json_object('productive_minutes', COALESCE(w.p, 0), 'neutral_minutes', COALESCE(w.n, 0),
  'waste_minutes', COALESCE(w.w, 0), 'top_activities', COALESCE(to_json(t.acts), '[]'::JSON)) AS VARCHAR) AS data_json
FROM profiles p LEFT JOIN w ON w.user_id = p.user_id LEFT JOIN t ON t.user_id = p.user_id
