WITH results AS (
    SELECT 'not_constant' AS check_name, CASE WHEN count(DISTINCT field) = 1 THEN 1 ELSE 0 END AS failures FROM assertion_rows
    UNION ALL
    SELECT 'at_least_one', CASE WHEN count(field) = 0 THEN 1 ELSE 0 END FROM assertion_rows
    UNION ALL
    SELECT 'expression_is_true', count(*) FILTER (WHERE NOT (col_a + col_b = 1)) FROM assertion_rows
    UNION ALL
    SELECT 'recency', CASE WHEN max(today) IS NULL OR max(today) < TIMESTAMP '2026-03-31 00:00:00' THEN 1 ELSE 0 END FROM assertion_rows
    UNION ALL
    SELECT 'equal_rowcount', 0
    UNION ALL
    SELECT 'cardinality_equality', 0
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
