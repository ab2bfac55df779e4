-- Best pair of adjacent hours; ties go to the earliest start hour.
WITH hp AS {q:hour_profile},
w AS (SELECT a.user_id, a.hour AS start_hour, (a.hour_mean + b.hour_mean) / 2 AS window_score
      FROM hp a JOIN hp b ON b.user_id = a.user_id AND b.hour = a.hour + 1)
SELECT user_id, CAST(start_hour AS INTEGER) AS start_hour, window_score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY round(window_score, 9) DESC, start_hour) AS rn FROM w)
WHERE rn = 1
