-- Up to three heaviest outgoing targets of each user's eight most influential labels.
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY weight DESC, source_label, target_label) AS r
           FROM influence_edges) WHERE r <= 5000),
a AS (SELECT * FROM {q:node_scores} n WHERE rank <= 8),
o AS (SELECT user_id, source_label, target_label, ROW_NUMBER() OVER (PARTITION BY user_id, source_label ORDER BY weight DESC, target_label) AS k FROM s),
t AS (SELECT user_id, source_label, list(target_label ORDER BY k) AS targets FROM o WHERE k <= 3 GROUP BY ALL)
SELECT a.user_id, 'ok' AS status, a.rank, a.label AS anchor, a.score AS influence_score,
  COALESCE(t.targets, []) AS targets, CAST(len(COALESCE(t.targets, [])) AS INTEGER) AS target_count
FROM a LEFT JOIN t ON t.user_id = a.user_id AND t.source_label = a.label
UNION ALL SELECT user_id, 'no_graph', NULL, NULL, NULL, NULL, NULL FROM profiles
WHERE user_id NOT IN (SELECT user_id FROM influence_edges)
