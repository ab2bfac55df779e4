-- Default actions plus every logged action, per profile user.
SELECT p.user_id, d.action FROM profiles p, (VALUES ('start_deep_work'), ('short_break'), ('block_social_app')) d(action)
UNION
SELECT i.user_id, i.action FROM interventions i JOIN profiles p ON p.user_id = i.user_id WHERE i.action IS NOT NULL
