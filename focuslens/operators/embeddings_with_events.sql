-- Stored embeddings updated in the last 30 days joined to their events.
SELECT m.event_id, m.user_id, m.predicted_class, m.confidence, m.used_fallback, m.text_input, m.updated_at,
  e.start_time, e.class AS event_class
FROM activity_embeddings m JOIN {ev_all} e ON e.event_id = m.event_id AND e.user_id = m.user_id
WHERE m.updated_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY AND m.updated_at <= TIMESTAMP '{as_of}'
