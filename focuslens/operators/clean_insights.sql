-- Response lines, trimmed of dashes and spaces, longer than 8 characters, first three kept.
WITH l AS (SELECT response_id, user_id,
    list_filter(list_transform(
      list_filter(string_split_regex(COALESCE(response, ''), '\r\n|[\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]'),
                  lambda x: regexp_replace(x, '^\s+$', '') <> ''),
      lambda x: regexp_replace(regexp_replace(x, '^[- ]+|[- ]+$', '', 'g'),
                               '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')),
      lambda x: length(x) > 8)[1:3] AS kept
  FROM llm_responses)
SELECT response_id, user_id, CASE WHEN len(kept) > 0 THEN 'local_llm' ELSE 'local_llm_required' END AS source,
  CASE WHEN len(kept) > 0 THEN kept END AS insights
FROM l
