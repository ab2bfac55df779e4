-- Events whose type names focused study work.
SELECT event_id, user_id, event_type FROM activity_events
WHERE lower(event_type) LIKE '%deep work%' OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%'
