-- Application name of every distinct title.
SELECT window_title,
  CASE WHEN strpos(window_title, ' - ') > 0
       THEN regexp_replace(string_split(window_title, ' - ')[-1], '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')
       ELSE COALESCE(NULLIF(regexp_replace(window_title, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ''), 'Unknown') END AS app
FROM (SELECT DISTINCT window_title FROM focus_samples WHERE window_title IS NOT NULL)
