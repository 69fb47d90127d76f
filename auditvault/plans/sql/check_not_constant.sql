SELECT 'not_constant' AS check_name, CAST(CASE WHEN count(DISTINCT flag_strict_mode) = 1 THEN 1 ELSE 0 END AS BIGINT) AS failures,
       count(DISTINCT flag_strict_mode) <> 1 AS passed
FROM invocation_stage
