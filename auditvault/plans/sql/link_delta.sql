WITH link AS (
    SELECT md5(concat_ws('-', coalesce(invocation_id, ''), coalesce(model_schema, ''), coalesce(model_name, ''),
                              coalesce(project_name, ''), coalesce(package_name, ''))) AS invocation_history_hsh,
           md5(coalesce(invocation_id, '')) AS invocation_hsh,
           md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS model_hsh,
           md5(coalesce(project_name, '')) AS project_hsh,
           md5(coalesce(package_name, '')) AS package_hsh,
           initial_row_count, invocation_row_count, final_row_count,
           event_timestamp AS load_dte, staged_at
    FROM invocation_stage
)
SELECT invocation_history_hsh, invocation_hsh, model_hsh, project_hsh, package_hsh,
       initial_row_count, invocation_row_count, final_row_count, load_dte, 'load-0002' AS invocation_id
FROM link b
WHERE b.staged_at >= TIMESTAMP '2026-02-14 00:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM link s
      WHERE s.staged_at < TIMESTAMP '2026-02-16 00:00:00'
        AND s.invocation_history_hsh = b.invocation_history_hsh AND s.load_dte = b.load_dte
  )
