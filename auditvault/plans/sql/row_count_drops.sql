WITH ev AS (
    SELECT DISTINCT invocation_id, engine_version, project_name, project_version, package_name, package_version,
           event_timestamp, model_schema, model_name, flag_strict_mode, flag_non_destructive, flag_full_refresh,
           initial_row_count, invocation_row_count, final_row_count
    FROM invocation_stage WHERE final_row_count IS NOT NULL
), ordered AS (
    SELECT model_schema, model_name, event_timestamp, invocation_id, final_row_count,
           lag(final_row_count) OVER (PARTITION BY model_schema, model_name
                                      ORDER BY event_timestamp, invocation_id NULLS FIRST, final_row_count) AS prev
    FROM ev
)
SELECT model_schema, model_name, event_timestamp, invocation_id, prev AS previous_final_row_count, final_row_count
FROM ordered WHERE prev IS NOT NULL AND final_row_count * 2 < prev
