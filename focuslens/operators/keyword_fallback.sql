-- Keyword classification of every event's text.
SELECT event_id, user_id,
  CASE WHEN regexp_matches(lower(text), 'instagram|netflix|tiktok|reddit|spotify|youtube - home|reels') THEN 'Waste'
       WHEN regexp_matches(lower(text), 'leetcode|system design|deep work|study|course|lecture|tutorial') THEN 'Productive'
       ELSE 'Neutral' END AS class,
  CASE WHEN regexp_matches(lower(text), 'instagram|netflix|tiktok|reddit|spotify|youtube - home|reels') THEN 0.55
       WHEN regexp_matches(lower(text), 'leetcode|system design|deep work|study|course|lecture|tutorial') THEN 0.58
       ELSE 0.45 END AS confidence
FROM {q:event_text} t
