-- Weighted directed edges from each user's transitions.
SELECT user_id, source_label, target_label,
  round(COUNT(*) * (0.7 + 0.3 * AVG(CASE WHEN target_productive THEN 1.0 ELSE 0.0 END)) / greatest(AVG(gap_minutes), 1.0), 6) AS weight,
  CAST(COUNT(*) AS INTEGER) AS transition_count, round(AVG(gap_minutes), 2) AS avg_gap_minutes,
  round(AVG(CASE WHEN target_productive THEN 1.0 ELSE 0.0 END), 4) AS positive_impact
FROM {q:transitions} t GROUP BY ALL
