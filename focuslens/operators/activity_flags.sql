-- Feature-rule flags of every event.
SELECT event_id, user_id,
  (lower(event_type) LIKE '%deep work%' OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%'
   OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'productive') AS is_productive,
  (lower(event_type) LIKE '%waste%' OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'waste') AS is_waste
FROM {ev_all}
