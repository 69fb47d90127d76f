WITH a AS (SELECT project_name AS v, count(*) AS n FROM invocation_stage GROUP BY 1),
     b AS (SELECT project_name AS v, count(*) AS n FROM column_stage GROUP BY 1),
     only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
     only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
     f AS (SELECT (SELECT count(*) FROM only_a) + (SELECT count(*) FROM only_b) AS failures)
SELECT 'cardinality_equality' AS check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM f
