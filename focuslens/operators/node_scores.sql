-- Influence score per label over the 5,000 heaviest edges; top 40.
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY weight DESC, source_label, target_label) AS r
           FROM influence_edges) WHERE r <= 5000),
e AS (SELECT user_id, source_label AS label, 0.65 * weight AS w FROM s UNION ALL SELECT user_id, target_label, 0.35 * weight FROM s),
g AS (SELECT user_id, label, round(SUM(w), 4) AS score FROM e GROUP BY ALL)
SELECT * FROM (SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, label) AS INTEGER) AS rank, label, score FROM g)
WHERE rank <= 40
