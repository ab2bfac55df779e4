-- Ten most recently updated disagreements per user.
SELECT * FROM (SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, start_time DESC, event_id DESC) AS INTEGER) AS rank,
  event_id, predicted_class AS predicted, event_class AS heuristic, round(confidence, 3) AS confidence, left(text_input, 120) AS text
  FROM {q:embeddings_with_events} j WHERE predicted_class <> event_class) WHERE rank <= 10
