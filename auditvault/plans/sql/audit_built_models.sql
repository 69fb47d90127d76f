WITH ctx AS (SELECT max(invocation_id) AS r FROM model_rows),
models AS (SELECT DISTINCT model_schema, model_name FROM model_catalog WHERE model_schema <> 'analytics_metrics'),
counts AS (
    SELECT m.model_schema, m.model_name,
           count(*) FILTER (WHERE m.invocation_id IS DISTINCT FROM ctx.r) AS initial_row_count,
           count(*) FILTER (WHERE m.invocation_id IS NOT DISTINCT FROM ctx.r) AS invocation_row_count,
           count(*) AS final_row_count
    FROM model_rows m, ctx GROUP BY m.model_schema, m.model_name
)
SELECT ctx.r AS invocation_id, '1.8.1' AS engine_version, 'audit_demo' AS project_name, '1.0.0' AS project_version,
       'audit_demo' AS package_name, '1.0.0' AS package_version, TIMESTAMP '2026-04-01 00:00:00' AS event_timestamp,
       b.model_schema, b.model_name, 'N' AS flag_strict_mode, 'Y' AS flag_non_destructive, 'N' AS flag_full_refresh,
       CAST(coalesce(c.initial_row_count, 0) AS BIGINT) AS initial_row_count,
       CAST(coalesce(c.invocation_row_count, 0) AS BIGINT) AS invocation_row_count,
       CAST(coalesce(c.final_row_count, 0) AS BIGINT) AS final_row_count
FROM models b CROSS JOIN ctx
LEFT JOIN counts c ON b.model_schema = c.model_schema AND b.model_name = c.model_name
