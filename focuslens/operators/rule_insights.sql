-- Rule-based advice from the week's class split.
WITH w AS (SELECT user_id, SUM(minutes) FILTER (WHERE class = 'Productive') AS p, SUM(minutes) FILTER (WHERE class = 'Neutral') AS n,
             SUM(minutes) FILTER (WHERE class = 'Waste') AS w FROM {q:class_totals} c GROUP BY user_id),
s AS (SELECT *, p + n + w AS t, CASE WHEN p + n + w > 0 THEN 100.0 * w / (p + n + w) END AS wp,
        CASE WHEN p + n + w > 0 THEN 100.0 * p / (p + n + w) END AS pp FROM w)
SELECT user_id, 'no_data' AS rule_id, CAST(NULL AS DOUBLE) AS pct FROM s WHERE t <= 0
UNION ALL SELECT user_id, 'waste_high', wp FROM s WHERE t > 0 AND wp >= 30
UNION ALL SELECT user_id, 'productive_high', pp FROM s WHERE t > 0 AND pp >= 50
UNION ALL SELECT user_id, 'neutral_over_productive', NULL FROM s WHERE t > 0 AND n > p
UNION ALL SELECT user_id, 'stable', NULL FROM s WHERE t > 0 AND NOT (wp >= 30) AND NOT (pp >= 50) AND NOT (n > p)
