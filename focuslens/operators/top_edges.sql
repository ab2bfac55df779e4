-- Each user's 120 heaviest stored edges.
SELECT * FROM (SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY weight DESC, source_label, target_label) AS INTEGER) AS rank,
  source_label, target_label, weight, transition_count, positive_impact FROM influence_edges) WHERE rank <= 120
