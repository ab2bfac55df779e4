-- Agreement of stored predictions with the rule-based class.
WITH j AS {q:embeddings_with_events},
g AS (SELECT user_id, COUNT(*) AS n, AVG(CASE WHEN predicted_class = event_class THEN 1.0 ELSE 0.0 END) AS agree,
        AVG(confidence) AS conf, AVG(CASE WHEN used_fallback THEN 1.0 ELSE 0.0 END) AS fb,
        COUNT(*) FILTER (WHERE predicted_class = 'Productive') AS productive,
        COUNT(*) FILTER (WHERE predicted_class = 'Neutral') AS neutral,
        COUNT(*) FILTER (WHERE predicted_class = 'Waste') AS waste FROM j GROUP BY user_id)
SELECT p.user_id, CASE WHEN g.n IS NULL THEN 'no_embeddings' ELSE 'ok' END AS status,
  CAST(COALESCE(g.n, 0) AS BIGINT) AS sample_size, CAST(round(CAST(g.agree AS DECIMAL(38, 12)), 4) AS DOUBLE) AS agreement, CAST(round(CAST(g.conf AS DECIMAL(38, 12)), 4) AS DOUBLE) AS avg_confidence,
  CAST(round(CAST(g.fb AS DECIMAL(38, 12)), 4) AS DOUBLE) AS fallback_rate, CAST(g.productive AS BIGINT) AS productive, CAST(g.neutral AS BIGINT) AS neutral,
  CAST(g.waste AS BIGINT) AS waste
FROM profiles p LEFT JOIN g ON g.user_id = p.user_id
