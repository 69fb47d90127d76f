WITH keys AS (
    SELECT DISTINCT 'model' AS hash_kind, md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS hash,
           model_schema AS key_1, model_name AS key_2
    FROM invocation_stage
    UNION
    SELECT DISTINCT 'project', md5(coalesce(n, '')), n, CAST(NULL AS VARCHAR)
    FROM (SELECT project_name AS n FROM invocation_stage UNION ALL SELECT package_name FROM invocation_stage)
)
SELECT * FROM keys k
WHERE (SELECT count(*) FROM keys o WHERE o.hash_kind = k.hash_kind AND o.hash = k.hash) > 1
