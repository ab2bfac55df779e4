-- Graph and rollup labels of every event.
SELECT event_id, user_id,
  left(COALESCE(NULLIF(regexp_replace(json_extract_string(mj, '$.raw_title'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ''),
                NULLIF(event_type, ''), 'Unknown'), 255) AS graph_label,
  COALESCE(NULLIF(json_extract_string(mj, '$.raw_title'), ''), NULLIF(event_type, ''), 'Unknown Activity') AS rollup_label,
  COALESCE(NULLIF(json_extract_string(mj, '$.app'), ''), 'Unknown') AS rollup_app
FROM {ev_all}
