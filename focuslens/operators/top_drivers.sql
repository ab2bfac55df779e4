-- Best-ranked Waste and Productive labels within the top 40.
WITH t AS {q:top_activities}
SELECT p.user_id,
  (SELECT label FROM t WHERE t.user_id = p.user_id AND t.class = 'Waste' ORDER BY rank LIMIT 1) AS top_waste_label,
  (SELECT label FROM t WHERE t.user_id = p.user_id AND t.class = 'Productive' ORDER BY rank LIMIT 1) AS top_productive_label
FROM profiles p
