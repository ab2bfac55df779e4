-- Two best actions by prior + mean reward + 0.35 exploration bonus over the newest 500 logs.
WITH l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) AS rk
           FROM interventions) WHERE rk <= 500),
bn AS (SELECT user_id, COUNT(*) AS big_n FROM l GROUP BY user_id),
st AS (SELECT user_id, action, COUNT(*) AS n, AVG(reward) AS m FROM l WHERE reward IS NOT NULL GROUP BY ALL),
j AS (SELECT a.user_id, a.action, a.prior, COALESCE(st.n, 0) AS n, COALESCE(st.m, 0.0) AS mean_reward,
        sqrt(2.0 * ln(COALESCE(bn.big_n, 0) + 1.0) / (COALESCE(st.n, 0) + 1.0)) AS bonus
      FROM {q:action_prior} a LEFT JOIN st ON st.user_id = a.user_id AND st.action = a.action
      LEFT JOIN bn ON bn.user_id = a.user_id),
s AS (SELECT *, prior + mean_reward + 0.35 * bonus AS raw, round(prior + mean_reward + 0.35 * bonus, 4) AS score FROM j),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, action) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, action, score, round(least(35.0, greatest(0.0, 12 * raw)), 2) AS predicted_uplift_pct,
  CAST(n AS BIGINT) AS sample_size, prior, mean_reward, bonus FROM r WHERE rank <= 2
