SELECT sha256(concat_ws('-', coalesce(invocation_id, ''), coalesce(model_schema, ''), model_name, project_name, coalesce(package_name, ''))) AS invocation_history_hsh,
       sha256(coalesce(invocation_id, '')) AS invocation_hsh,
       sha256(concat_ws('-', coalesce(model_schema, ''), model_name)) AS model_hsh,
       sha256(project_name) AS project_hsh,
       sha256(coalesce(package_name, '')) AS package_hsh,
       initial_row_count, invocation_row_count, final_row_count, event_timestamp AS load_dte, 'load-0001' AS invocation_id
FROM invocation_stage
