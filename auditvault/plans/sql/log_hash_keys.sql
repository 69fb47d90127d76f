SELECT md5(concat_ws('-', coalesce(invocation_id, ''), coalesce(model_schema, ''), coalesce(model_name, ''),
                          coalesce(project_name, ''), coalesce(package_name, ''))) AS invocation_history_hsh,
       md5(coalesce(invocation_id, '')) AS invocation_hsh,
       md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS model_hsh,
       md5(coalesce(project_name, '')) AS project_hsh,
       md5(coalesce(package_name, '')) AS package_hsh,
       md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                          coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS run_diff_hsh,
       md5(coalesce(project_version, '')) AS project_diff_hsh,
       md5(coalesce(package_version, '')) AS package_diff_hsh,
       event_timestamp AS load_dte
FROM invocation_stage
