SELECT 'at_least_one' AS check_name, CAST(CASE WHEN count(invocation_id) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures,
       count(invocation_id) > 0 AS passed
FROM model_rows
