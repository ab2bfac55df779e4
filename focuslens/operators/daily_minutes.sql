-- Per observed local day of the 60-day lookback: flag and class minutes, focus totals.
SELECT user_id, local_date,
  CAST(SUM(CASE WHEN lower(event_type) LIKE '%deep work%' OR lower(event_type) LIKE '%study%' OR lower(event_type) LIKE '%algorithm%'
    OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'productive' THEN duration_minutes ELSE 0 END) AS BIGINT) AS flag_productive_minutes,
  CAST(SUM(CASE WHEN lower(event_type) LIKE '%waste%' OR lower(COALESCE(json_extract_string(mj, '$.classification'), '')) = 'waste'
    THEN duration_minutes ELSE 0 END) AS BIGINT) AS flag_waste_minutes,
  CAST(SUM(CASE WHEN class = 'Productive' THEN duration_minutes ELSE 0 END) AS BIGINT) AS class_productive_minutes,
  CAST(SUM(CASE WHEN class = 'Waste' THEN duration_minutes ELSE 0 END) AS BIGINT) AS class_waste_minutes,
  CAST(COALESCE(SUM(focus_score), 0) AS BIGINT) AS focus_sum, CAST(COUNT(focus_score) AS BIGINT) AS focus_count
FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 60 DAY GROUP BY user_id, local_date
