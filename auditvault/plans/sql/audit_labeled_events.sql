WITH ctx AS (SELECT max(invocation_id) AS r FROM model_rows),
models AS (SELECT DISTINCT model_schema, model_name FROM model_catalog WHERE model_schema <> 'analytics_metrics'),
counts AS (
    SELECT m.model_schema, m.model_name,
           count(*) FILTER (WHERE m.invocation_id IS DISTINCT FROM ctx.r) AS i,
           count(*) FILTER (WHERE m.invocation_id IS NOT DISTINCT FROM ctx.r) AS n,
           count(*) AS f
    FROM model_rows m, ctx GROUP BY m.model_schema, m.model_name
)
SELECT 'model run:NON_DESTRUCTIVE:FULL_REFRESH' AS event_name, b.model_schema AS event_schema, b.model_name AS event_model,
       ctx.r AS invocation_id, '1.0.0' AS project_version,
       CAST(coalesce(c.i, 0) AS BIGINT) AS initial_row_count, CAST(coalesce(c.n, 0) AS BIGINT) AS run_row_count,
       CAST(coalesce(c.f, 0) AS BIGINT) AS final_row_count
FROM models b CROSS JOIN ctx
LEFT JOIN counts c ON b.model_schema = c.model_schema AND b.model_name = c.model_name
