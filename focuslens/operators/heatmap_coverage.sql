-- Populated heatmap cells and their focus bands.
SELECT user_id, CAST(COUNT(avg_focus) AS INTEGER) AS populated,
  CAST(COUNT(*) FILTER (WHERE avg_focus >= 8) AS INTEGER) AS band_8,
  CAST(COUNT(*) FILTER (WHERE avg_focus >= 6 AND avg_focus < 8) AS INTEGER) AS band_6,
  CAST(COUNT(*) FILTER (WHERE avg_focus >= 4 AND avg_focus < 6) AS INTEGER) AS band_4,
  CAST(COUNT(*) FILTER (WHERE avg_focus >= 2 AND avg_focus < 4) AS INTEGER) AS band_2,
  CAST(COUNT(*) FILTER (WHERE avg_focus < 2) AS INTEGER) AS band_low,
  CAST(COUNT(*) FILTER (WHERE avg_focus IS NULL) AS INTEGER) AS empty
FROM {q:focus_heatmap} h GROUP BY user_id
