-- Continuous ingest ends with exactly the rows of batch event ingest.
SELECT * FROM {q:ingest_event_payloads} i
