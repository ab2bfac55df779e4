-- Context prior of each candidate action.
SELECT s.user_id, s.action,
  CASE WHEN s.action = 'block_social_app' THEN CASE WHEN c.waste_minutes >= 20 THEN 0.6 ELSE 0.2 END
       WHEN s.action = 'short_break' THEN CASE WHEN c.regime = 'burnout' OR c.productive_minutes >= 90 THEN 0.55 ELSE 0.25 END
       WHEN s.action = 'start_deep_work' THEN least(0.9, greatest(0.1,
         CASE WHEN c.hour BETWEEN 8 AND 13 THEN 0.5 ELSE 0.35 END + CASE WHEN c.regime = 'exam' THEN 0.10 ELSE 0.0 END
         - CASE WHEN c.waste_minutes > c.productive_minutes THEN 0.08 ELSE 0.0 END))
       ELSE 0.25 END AS prior
FROM {q:action_space} s JOIN {q:recent_context} c ON c.user_id = s.user_id
