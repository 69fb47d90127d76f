SELECT 'not_empty_string' AS check_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM model_rows WHERE status = ''
