-- Distinct labels of the 5,000 heaviest edges.
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY weight DESC, source_label, target_label) AS r
           FROM influence_edges) WHERE r <= 5000)
SELECT user_id, source_label AS label FROM s UNION SELECT user_id, target_label FROM s
