-- Best eight next-day blocks per user from the blended forecast and regime.
WITH f AS (SELECT b.*, g.regime_label AS regime FROM {q:blended_forecast} b LEFT JOIN {q:detect_regime} g ON g.user_id = b.user_id),
s AS (SELECT *, CASE WHEN hour >= 22 OR hour <= 5 THEN 0.30 WHEN hour >= 19 THEN 0.15 ELSE 0.0 END
              + CASE WHEN regime = 'burnout' THEN 0.10 ELSE 0.0 END + CASE WHEN waste_risk > 0.5 THEN 0.10 ELSE 0.0 END AS fat,
        COUNT(*) OVER (PARTITION BY user_id) AS fc FROM f),
r AS (SELECT *, round(predicted_focus / 10.0 + productive_potential - fat, 3) AS score FROM s),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, step) AS rank FROM r)
SELECT user_id, CAST(rank AS INTEGER) AS rank, ts_local AS start_local, ts_local + INTERVAL 1 HOUR AS end_local, hour, score,
  round(predicted_focus / 10.0, 3) AS focus_gain, round(productive_potential, 3) AS consistency, round(fat, 3) AS fatigue,
  waste_risk, confidence,
  CASE WHEN waste_risk > 0.6 THEN 'block_social' WHEN regime = 'burnout' THEN 'light_review' WHEN regime = 'exam' THEN 'problem_solving'
       WHEN predicted_focus >= 7.5 THEN 'deep_coding' ELSE 'structured_study' END AS task,
  regime, CAST(fc AS INTEGER) AS forecast_count, 'sequence_heuristic_v1' AS model_type
FROM k WHERE rank <= 8
