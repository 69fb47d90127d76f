SELECT invocation_id, engine_version, project_name, project_version, package_name, package_version,
       event_timestamp, event_timestamp AS load_dte, model_schema, model_name,
       flag_strict_mode, flag_non_destructive, flag_full_refresh,
       initial_row_count, invocation_row_count, final_row_count
FROM invocation_stage
