-- Text of every event: type, stripped title, app and context, then the metadata text.
SELECT event_id, user_id, concat_ws(' | ',
  NULLIF(event_type, ''),
  NULLIF(regexp_replace(json_extract_string(mj, '$.raw_title'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ''),
  NULLIF(regexp_replace(json_extract_string(mj, '$.app'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ''),
  NULLIF(regexp_replace(json_extract_string(mj, '$.context'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ''),
  NULLIF(metadata, '')) AS text
FROM {ev_all}
