-- Accepted action-log posts with their typed fields, stated with DuckDB's JSON functions.
WITH p AS (SELECT post_id, user_id, received_at, try_cast(body AS JSON) AS j FROM decision_posts),
f AS (SELECT *, json_type(j) AS jt,
        json_type(j, '$.action') AS k_a, regexp_replace(json_extract_string(j, '$.action'), '^\s+|\s+$', '', 'g') AS a,
        json_type(j, '$.context') AS k_c, json_extract(j, '$.context') AS c,
        json_type(j, '$.predicted_uplift') AS k_u, json_extract_string(j, '$.predicted_uplift') AS t_u,
        json_type(j, '$.reward') AS k_r, json_extract_string(j, '$.reward') AS t_r,
        json_type(j, '$.accepted') AS k_acc, json_extract(j, '$.accepted') AS acc,
        json_type(j, '$.notes') AS k_n, json_extract_string(j, '$.notes') AS n
      FROM p),
v AS (SELECT *,
        CASE WHEN k_u IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_u = 'VARCHAR'
               AND regexp_matches(t_u, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'))
             THEN try_cast(trim(t_u) AS DOUBLE) END AS u,
        CASE WHEN k_r IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_r = 'VARCHAR'
               AND regexp_matches(t_r, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'))
             THEN try_cast(trim(t_r) AS DOUBLE) END AS r
      FROM f)
SELECT post_id, user_id, a AS action,
  CASE WHEN k_c IS NULL OR k_c = 'NULL' THEN '{}' ELSE CAST(c AS VARCHAR) END AS context,
  CASE WHEN k_u IS NULL THEN 0.0 ELSE u END AS predicted_uplift, r AS reward,
  CASE WHEN k_acc IS NULL THEN true ELSE CAST(acc AS BOOLEAN) END AS accepted,
  COALESCE(n, '') AS notes, received_at AS created_at
FROM v
WHERE jt = 'OBJECT' AND k_a IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND a <> ''
  AND (k_c IS NULL OR k_c IN ('NULL', 'OBJECT'))
  AND (k_u IS NULL OR (u IS NOT NULL AND isfinite(u)))
  AND (k_r IS NULL OR k_r = 'NULL' OR (r IS NOT NULL AND isfinite(r)))
  AND (k_acc IS NULL OR k_acc = 'BOOLEAN') AND (k_n IS NULL OR k_n = 'VARCHAR')
