-- Accepted event payloads with their typed fields, stated with DuckDB's JSON functions.
WITH p AS (SELECT payload_id, user_id, try_cast(body AS JSON) AS j FROM payloads),
f AS (SELECT payload_id, user_id, j,
        json_type(j) AS jt,
        json_type(j, '$.event_type') AS k_et, json_extract_string(j, '$.event_type') AS t_et,
        json_type(j, '$.duration_minutes') AS k_du, json_extract_string(j, '$.duration_minutes') AS t_du,
        json_type(j, '$.start_time') AS k_st, json_extract_string(j, '$.start_time') AS t_st,
        json_type(j, '$.focus_score') AS k_fs, json_extract_string(j, '$.focus_score') AS t_fs,
        json_type(j, '$.metadata') AS k_md, json_extract(j, '$.metadata') AS md
      FROM p),
v AS (SELECT *,
        regexp_replace(t_et, '^\s+|\s+$', '', 'g') AS et,
        CASE WHEN k_du IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND regexp_matches(t_du, '^-?[0-9]+(\.0*)?$')
             THEN try_cast(regexp_extract(t_du, '^(-?[0-9]+)', 1) AS INTEGER) END AS du,
        CASE WHEN k_fs IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND regexp_matches(t_fs, '^-?[0-9]+(\.0*)?$')
             THEN try_cast(regexp_extract(t_fs, '^(-?[0-9]+)', 1) AS INTEGER) END AS fs,
        CASE WHEN NOT regexp_matches(t_st, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$') THEN NULL
             WHEN length(t_st) > 10 AND regexp_matches(t_st, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
             THEN CAST(try_cast(replace(t_st, 'z', 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
             ELSE CAST(timezone('UTC', timezone('{tz}', try_cast(t_st AS TIMESTAMP))) AS TIMESTAMP) END AS st
      FROM f)
SELECT payload_id, user_id, et AS event_type,
  CASE WHEN k_st IS NULL THEN TIMESTAMP '{as_of}' ELSE st END AS start_time,
  du AS duration_minutes, fs AS focus_score, CASE WHEN k_md IS NULL THEN '{}' ELSE CAST(md AS VARCHAR) END AS metadata
FROM v
WHERE jt = 'OBJECT' AND k_et IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND et <> '' AND length(et) <= 100
  AND du IS NOT NULL AND (k_st IS NULL OR (k_st = 'VARCHAR' AND st IS NOT NULL))
  AND (k_fs IS NULL OR k_fs = 'NULL' OR fs IS NOT NULL) AND (k_md IS NULL OR k_md = 'OBJECT')
