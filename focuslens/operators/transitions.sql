-- Consecutive lookback events per user with graph labels and start-to-start gap.
WITH e AS (SELECT user_id, event_id, start_time, class,
    left(COALESCE(NULLIF(regexp_replace(json_extract_string(mj, '$.raw_title'), '^\s+|\s+$', '', 'g'), ''), NULLIF(event_type, ''), 'Unknown'), 255) AS label
  FROM {ev} WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 60 DAY),
l AS (SELECT *, LAG(event_id) OVER w AS pe, LAG(start_time) OVER w AS ps, LAG(label) OVER w AS pl FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY start_time, event_id))
SELECT user_id, pe AS source_event_id, event_id AS target_event_id, pl AS source_label, label AS target_label,
  epoch_us(start_time - ps) / 60000000.0 AS gap_minutes, class = 'Productive' AS target_productive
FROM l WHERE pe IS NOT NULL
