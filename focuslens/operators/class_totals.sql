-- Week minutes per activity class; all three classes for every profile user.
WITH c AS (SELECT p.user_id, c.class FROM profiles p, (VALUES ('Productive'), ('Neutral'), ('Waste')) c(class)),
a AS (SELECT user_id, class, SUM(duration_minutes) AS m FROM {ev} WHERE local_date >= DATE '{week_start}' GROUP BY ALL)
SELECT c.user_id, c.class, CAST(COALESCE(a.m, 0) AS BIGINT) AS minutes FROM c LEFT JOIN a USING (user_id, class)
