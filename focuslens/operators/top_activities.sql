-- Top 40 week activities per user.
SELECT * FROM (SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY minutes DESC, last_seen DESC,
    label COLLATE "C", app, class) AS INTEGER) AS rank, label, app, class, minutes, sessions, last_seen FROM {q:activity_rollup} r)
WHERE rank <= 40
