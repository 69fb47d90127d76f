SELECT project_name, project_version, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       CAST(count(DISTINCT invocation_id) AS BIGINT) AS runs,
       CAST(count(DISTINCT (coalesce(model_schema, chr(0) || 'null'), model_name)) AS BIGINT) AS models
FROM invocation_stage
GROUP BY project_name, project_version
