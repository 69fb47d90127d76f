SELECT invocation_id, engine_version, project_name, project_version, package_name, package_version,
       event_timestamp, model_schema, model_name, flag_strict_mode, flag_non_destructive, flag_full_refresh,
       initial_row_count, invocation_row_count, final_row_count,
       CAST(count(*) AS BIGINT) AS copies, min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM invocation_stage
GROUP BY ALL
HAVING count(*) > 1
