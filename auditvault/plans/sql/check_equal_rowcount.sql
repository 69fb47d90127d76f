SELECT 'equal_rowcount' AS check_name,
       CAST(abs((SELECT count(*) FROM invocation_stage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invocation_stage))) AS BIGINT) AS failures,
       (SELECT count(*) FROM invocation_stage) = (SELECT count(*) FROM (SELECT DISTINCT * FROM invocation_stage)) AS passed
