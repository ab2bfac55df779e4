-- Productive and waste minutes by class, and focus as a double.
SELECT event_id, user_id,
  CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END AS productive_minutes,
  CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END AS waste_minutes,
  CAST(focus_score AS DOUBLE) AS focus_value
FROM {ev_all}
