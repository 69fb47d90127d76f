WITH batch AS (
    SELECT model_schema, model_name, min(event_timestamp) AS load_dte
    FROM invocation_stage
    WHERE staged_at >= TIMESTAMP '2026-02-14 00:00:00'
    GROUP BY model_schema, model_name
), stored AS (
    SELECT DISTINCT model_schema, model_name FROM invocation_stage WHERE staged_at < TIMESTAMP '2026-02-16 00:00:00'
)
SELECT md5(concat_ws('-', coalesce(b.model_schema, ''), coalesce(b.model_name, ''))) AS model_hsh,
       b.model_schema, b.model_name, b.load_dte, 'load-0002' AS invocation_id
FROM batch b
WHERE NOT EXISTS (
    SELECT 1 FROM stored s
    WHERE s.model_schema IS NOT DISTINCT FROM b.model_schema AND s.model_name IS NOT DISTINCT FROM b.model_name
)
