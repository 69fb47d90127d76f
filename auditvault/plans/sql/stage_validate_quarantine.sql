SELECT *,
       CASE
         WHEN invocation_id IS NULL OR model_schema IS NULL OR model_name IS NULL THEN 'missing_key'
         WHEN coalesce(flag_strict_mode IN ('Y', 'N'), false) = false
           OR coalesce(flag_non_destructive IN ('Y', 'N'), false) = false
           OR coalesce(flag_full_refresh IN ('Y', 'N'), false) = false THEN 'bad_flag'
         WHEN final_row_count IS NOT NULL AND final_row_count >= 0 AND (
                (initial_row_count IS NULL AND invocation_row_count IS NULL AND final_row_count = 0)
             OR (initial_row_count IS NOT NULL AND invocation_row_count IS NOT NULL AND initial_row_count >= 0
                 AND invocation_row_count >= 0 AND initial_row_count + invocation_row_count = final_row_count))
           THEN NULL
         ELSE 'bad_counts'
       END AS reason
FROM (
    SELECT invocation_id, engine_version, project_name, project_version, package_name, package_version,
           event_timestamp, model_schema, model_name, flag_strict_mode, flag_non_destructive, flag_full_refresh,
           initial_row_count, invocation_row_count, final_row_count, staged_at, CAST(count(*) AS BIGINT) AS copies
    FROM invocation_stage GROUP BY ALL
)
