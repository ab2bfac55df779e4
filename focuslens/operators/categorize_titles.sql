-- The poller's first-match rules on every distinct non-empty title.
WITH t AS (SELECT DISTINCT window_title, lower(window_title) AS lt FROM focus_samples WHERE window_title IS NOT NULL AND window_title <> ''),
r AS (SELECT *, CASE
    WHEN regexp_matches(lt, 'visual studio code|pycharm|cursor|neovim|vim|jupyter|intellij|sublime text|atom') THEN 1
    WHEN regexp_matches(lt, 'leetcode|neetcode') THEN 2
    WHEN regexp_matches(lt, '\.pdf|operating systems|dbms') THEN 3
    WHEN strpos(lt, 'youtube') > 0 AND regexp_matches(lt, 'tutorial|course|lecture|lesson|review|explained|documentation|system design|machine learning|deep learning|data structures|algorithms|leetcode') THEN 4
    WHEN strpos(lt, 'youtube') > 0 THEN 5
    WHEN regexp_matches(lt, 'instagram|netflix|amazon prime|prime video|disney|hotstar|spotify|twitch|reddit|facebook|x\.com|twitter|tiktok|anime|crunchyroll|hulu|movie|movies|game|steam|epic games') THEN 6
    ELSE 7 END AS rule FROM t),
w AS (SELECT r.*, list_filter(['tutorial', 'course', 'lecture', 'lesson', 'review', 'explained', 'documentation', 'system design',
        'machine learning', 'deep learning', 'data structures', 'algorithms', 'leetcode'], lambda x: strpos(lt, x) > 0)[1] AS learn,
      list_filter(['instagram', 'netflix', 'amazon prime', 'prime video', 'disney', 'hotstar', 'spotify', 'twitch', 'reddit',
        'facebook', 'x.com', 'twitter', 'tiktok', 'anime', 'crunchyroll', 'hulu', 'movie', 'movies', 'game', 'steam',
        'epic games'], lambda x: strpos(lt, x) > 0)[1] AS waste FROM r)
SELECT w.window_title,
  ['Deep Work', 'Algorithm Practice', 'Study', 'Study', 'Neutral', 'Waste', 'Neutral'][rule] AS event_type,
  ['Productive', 'Productive', 'Productive', 'Productive', 'Neutral', 'Waste', 'Neutral'][rule] AS classification,
  ['IDE', 'Browser', 'PDF/Notes', 'YouTube', 'YouTube', NULL, NULL][rule] AS platform,
  ['Coding', 'Interview Prep', 'University Curriculum', 'Learning', NULL, NULL, NULL][rule] AS context,
  CASE WHEN rule = 4 THEN learn WHEN rule = 6 THEN waste END AS trigger, a.app
FROM w JOIN {q:extract_app} a ON a.window_title = w.window_title
