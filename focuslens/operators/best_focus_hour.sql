-- Today's local hour with the highest mean focus; ties go to the earliest hour.
WITH h AS (
  SELECT user_id, hour, AVG(focus_score) AS m FROM {ev}
  WHERE local_date = DATE '{today}' AND focus_score IS NOT NULL GROUP BY user_id, hour),
b AS (SELECT user_id, arg_max(hour, m * 100 - hour * 0.0001) AS h FROM (
        SELECT user_id, hour, m, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY m DESC, hour) AS rn FROM h) t
      WHERE rn = 1 GROUP BY user_id)
SELECT p.user_id, CASE WHEN b.h IS NULL THEN NULL ELSE lpad(CAST(b.h AS VARCHAR), 2, '0') || ':00' END AS best_focus_hour
FROM profiles p LEFT JOIN b ON b.user_id = p.user_id
