SELECT 'recency' AS check_name,
       CAST(CASE WHEN max(event_timestamp) IS NULL OR max(event_timestamp) < TIMESTAMP '2026-03-31 00:00:00' THEN 1 ELSE 0 END AS BIGINT) AS failures,
       NOT (max(event_timestamp) IS NULL OR max(event_timestamp) < TIMESTAMP '2026-03-31 00:00:00') AS passed
FROM invocation_stage
