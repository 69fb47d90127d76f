SELECT CAST(event_timestamp AS DATE) AS day,
       CAST(count(DISTINCT invocation_id) AS BIGINT) AS runs,
       CAST(count(DISTINCT invocation_id) FILTER (WHERE flag_strict_mode = 'Y') AS BIGINT) AS strict_runs,
       CAST(count(DISTINCT invocation_id) FILTER (WHERE flag_non_destructive = 'Y') AS BIGINT) AS non_destructive_runs,
       CAST(count(DISTINCT invocation_id) FILTER (WHERE flag_full_refresh = 'Y') AS BIGINT) AS full_refresh_runs
FROM invocation_stage
GROUP BY 1
