-- Minutes today of events whose type mentions deep work, per profile user.
SELECT p.user_id, CAST(COALESCE(SUM(e.duration_minutes), 0) AS BIGINT) AS deep_work_minutes
FROM profiles p
LEFT JOIN {ev} e ON e.user_id = p.user_id AND e.local_date = DATE '{today}'
  AND lower(e.event_type) LIKE '%deep work%'
GROUP BY p.user_id
