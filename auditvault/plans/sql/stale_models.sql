WITH last AS (
    SELECT model_schema, model_name, max(event_timestamp) AS last_logged,
           bool_or(event_timestamp >= TIMESTAMP '2026-03-23 00:00:00') AS recent
    FROM invocation_stage GROUP BY model_schema, model_name
)
SELECT c.model_schema, c.model_name, c.owner_name, l.last_logged
FROM model_catalog c
LEFT JOIN last l ON c.model_schema = l.model_schema AND c.model_name = l.model_name
WHERE c.model_schema <> 'analytics_metrics' AND NOT coalesce(l.recent, false)
