WITH ev AS (
    SELECT DISTINCT invocation_id, engine_version, project_name, project_version, package_name, package_version,
           event_timestamp, model_schema, model_name, flag_strict_mode, flag_non_destructive, flag_full_refresh,
           initial_row_count, invocation_row_count, final_row_count
    FROM invocation_stage WHERE invocation_id IS NOT NULL
)
SELECT invocation_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       CAST(count(*) AS BIGINT) AS events,
       CAST((SELECT count(*) FROM (SELECT DISTINCT e2.model_schema, e2.model_name FROM ev e2 WHERE e2.invocation_id = ev.invocation_id)) AS BIGINT) AS models,
       CAST(coalesce(sum(invocation_row_count), 0) AS BIGINT) AS rows_inserted,
       bool_or(flag_full_refresh = 'Y') IS TRUE AS full_refresh
FROM ev GROUP BY invocation_id
