WITH written AS (
    SELECT model_schema, model_name, invocation_id FROM model_rows
    UNION ALL SELECT model_schema, model_name, invocation_id FROM backfill_rows
),
runs AS (
    SELECT DISTINCT invocation_id FROM written
    WHERE invocation_id IS NOT NULL AND invocation_id NOT IN (SELECT invocation_id FROM invocation_stage WHERE invocation_id IS NOT NULL)
),
totals AS (SELECT model_schema, model_name, count(*) AS n FROM written WHERE model_schema <> 'analytics_metrics' GROUP BY ALL),
own AS (SELECT model_schema, model_name, invocation_id, count(*) AS n FROM written JOIN runs USING (invocation_id) GROUP BY ALL)
SELECT invocation_id, '1.8.1' AS engine_version, 'audit_demo' AS project_name, '1.0.0' AS project_version,
       'audit_demo' AS package_name, '1.0.0' AS package_version, TIMESTAMP '2026-04-01 00:00:00' AS event_timestamp,
       model_schema, model_name, 'N' AS flag_strict_mode, 'Y' AS flag_non_destructive, 'N' AS flag_full_refresh,
       totals.n - own.n AS initial_row_count, own.n AS invocation_row_count, totals.n AS final_row_count
FROM own JOIN totals USING (model_schema, model_name)
