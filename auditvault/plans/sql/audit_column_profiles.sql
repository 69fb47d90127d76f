WITH ctx AS (SELECT max(invocation_id) AS r FROM model_rows),
models AS (SELECT DISTINCT model_schema, model_name FROM model_catalog WHERE model_schema <> 'analytics_metrics'),
profiles AS (
    SELECT model_schema, model_name, 'invocation_id' AS column_name, 'string' AS data_type_name,
           count(*) FILTER (WHERE invocation_id IS NULL OR invocation_id = '') AS e, count(DISTINCT invocation_id) AS u
    FROM model_rows GROUP BY model_schema, model_name
    UNION ALL
    SELECT model_schema, model_name, 'record_key' AS column_name, 'string' AS data_type_name,
           count(*) FILTER (WHERE record_key IS NULL OR record_key = '') AS e, count(DISTINCT record_key) AS u
    FROM model_rows GROUP BY model_schema, model_name
    UNION ALL
    SELECT model_schema, model_name, 'status' AS column_name, 'string' AS data_type_name,
           count(*) FILTER (WHERE status IS NULL OR status = '') AS e, count(DISTINCT status) AS u
    FROM model_rows GROUP BY model_schema, model_name
    UNION ALL
    SELECT model_schema, model_name, 'amount' AS column_name, 'decimal(18,2)' AS data_type_name,
           count(*) FILTER (WHERE amount IS NULL) AS e, count(DISTINCT amount) AS u
    FROM model_rows GROUP BY model_schema, model_name
    UNION ALL
    SELECT model_schema, model_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type_name,
           count(*) FILTER (WHERE updated_at IS NULL) AS e, count(DISTINCT updated_at) AS u
    FROM model_rows GROUP BY model_schema, model_name
    UNION ALL
    SELECT model_schema, model_name, 'note' AS column_name, 'string' AS data_type_name,
           count(*) FILTER (WHERE note IS NULL OR note = '') AS e, count(DISTINCT note) AS u
    FROM model_rows GROUP BY model_schema, model_name
)
SELECT ctx.r AS invocation_id, '1.8.1' AS engine_version, 'audit_demo' AS project_name, '1.0.0' AS project_version,
       'audit_demo' AS package_name, '1.0.0' AS package_version, TIMESTAMP '2026-04-01 00:00:00' AS event_timestamp,
       p.model_schema, p.model_name, p.column_name, p.data_type_name,
       CAST(p.e AS BIGINT) AS empty_row_count, CAST(p.u AS BIGINT) AS unique_value_count
FROM profiles p CROSS JOIN ctx
WHERE EXISTS (SELECT 1 FROM models b WHERE b.model_schema = p.model_schema AND b.model_name = p.model_name)
