-- Sessions from deduplicated samples: runs of one activity type, ended by the next other-type or idle sample.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM focus_samples),
c AS (SELECT s.*, CASE WHEN s.window_title IS NULL OR s.window_title = '' THEN NULL ELSE k.event_type END AS atype,
        k.platform, k.context, k.classification, k.trigger, k.app
      FROM s LEFT JOIN {q:categorize_titles} k ON k.window_title = s.window_title),
f AS (SELECT *, CASE WHEN LAG(sample_id) OVER w IS NULL OR LAG(atype) OVER w IS DISTINCT FROM atype THEN 1 ELSE 0 END AS st
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts, sample_id)),
g AS (SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY ts, sample_id ROWS UNBOUNDED PRECEDING) AS run FROM f),
r AS (SELECT user_id, run, COUNT(*) AS n, arg_min(struct_pack(ts := ts, atype := atype, platform := platform, context := context,
        classification := classification, trigger := trigger, app := app, title := window_title), (ts, sample_id)) AS fs FROM g GROUP BY user_id, run)
SELECT a.user_id, a.fs.atype AS event_type, a.fs.ts AS start_time, b.fs.ts AS emitted_at, CAST(a.n AS INTEGER) AS duration_minutes,
  CAST(json_merge_patch('{}', json_object('platform', a.fs.platform, 'context', a.fs.context, 'classification', a.fs.classification,
    'trigger', a.fs.trigger, 'app', a.fs.app, 'raw_title', a.fs.title)) AS VARCHAR) AS metadata
FROM r a JOIN r b ON b.user_id = a.user_id AND b.run = a.run + 1
WHERE a.fs.atype IS NOT NULL AND a.n >= 2
