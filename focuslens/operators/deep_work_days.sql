-- Distinct local dates with a deep-work event, over all history up to the instant.
SELECT DISTINCT user_id, local_date FROM {ev} WHERE lower(event_type) LIKE '%deep work%'
