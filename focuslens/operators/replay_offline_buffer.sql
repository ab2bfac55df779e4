-- One row per buffered payload: accepted exactly when event ingest accepts it.
SELECT p.payload_id, p.user_id, p.payload_id IN (SELECT payload_id FROM {q:ingest_event_payloads} i) AS accepted
FROM payloads p
