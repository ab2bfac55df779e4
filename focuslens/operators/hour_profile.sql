-- Unweighted mean of each hour's non-null rounded heatmap cells.
SELECT user_id, hour, AVG(avg_focus) AS hour_mean, CAST(COUNT(*) AS INTEGER) AS cells
FROM {q:focus_heatmap} h WHERE avg_focus IS NOT NULL GROUP BY ALL
