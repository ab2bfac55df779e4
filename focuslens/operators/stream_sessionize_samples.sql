-- After all arrived samples, the stream holds exactly the sessions that ended at or before the newest sample time
-- minus the 4-day delay.
SELECT * FROM {q:sessionize_samples} s
WHERE emitted_at <= (SELECT MAX(ts) FROM focus_samples) - INTERVAL 4 DAY
