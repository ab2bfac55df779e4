-- Best two-hour window and waste-over-productive rules.
SELECT b.user_id, 'best_window' AS rule_id, b.start_hour AS window_start,
  lpad(CAST(b.start_hour AS VARCHAR), 2, '0') || ':00-' || lpad(CAST(b.start_hour + 2 AS VARCHAR), 2, '0') || ':00' AS window_label
FROM {q:best_focus_window} b JOIN profiles p ON p.user_id = b.user_id
UNION ALL
SELECT user_id, 'waste_over_productive', NULL, NULL FROM {q:class_totals} c GROUP BY user_id
HAVING SUM(minutes) FILTER (WHERE class = 'Waste') > SUM(minutes) FILTER (WHERE class = 'Productive')
