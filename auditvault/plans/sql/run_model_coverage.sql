WITH catalog AS (
    SELECT * FROM model_catalog WHERE model_schema <> 'analytics_metrics'
), runs AS (
    SELECT invocation_id, min(project_name) AS project_name
    FROM invocation_stage WHERE invocation_id IS NOT NULL GROUP BY invocation_id
), owned AS (
    SELECT owner_name, count(*) AS n FROM (SELECT DISTINCT owner_name, model_schema, model_name FROM catalog) GROUP BY owner_name
), audited AS (
    SELECT r.invocation_id, count(*) AS n
    FROM (SELECT DISTINCT invocation_id, model_schema, model_name FROM invocation_stage WHERE invocation_id IS NOT NULL) l
    JOIN runs r ON l.invocation_id = r.invocation_id
    WHERE EXISTS (SELECT 1 FROM catalog c WHERE c.model_schema = l.model_schema AND c.model_name = l.model_name
                  AND c.owner_name = r.project_name)
    GROUP BY r.invocation_id
)
SELECT r.invocation_id, r.project_name,
       CAST(coalesce(o.n, 0) AS BIGINT) AS owned_models,
       CAST(coalesce(a.n, 0) AS BIGINT) AS audited_models,
       CAST(coalesce(o.n, 0) - coalesce(a.n, 0) AS BIGINT) AS skipped_models
FROM runs r
LEFT JOIN owned o ON o.owner_name = r.project_name
LEFT JOIN audited a ON a.invocation_id = r.invocation_id
