WITH names AS (
    SELECT project_name AS name, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name AS name, event_timestamp AS t FROM invocation_stage
)
SELECT md5(coalesce(name, '')) AS project_hsh, name AS project_name, min(t) AS load_dte, 'load-0001' AS invocation_id
FROM names
GROUP BY name
