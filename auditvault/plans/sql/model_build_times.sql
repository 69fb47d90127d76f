WITH ev AS (
    SELECT DISTINCT invocation_id, model_schema, model_name, event_timestamp
    FROM invocation_stage WHERE invocation_id IS NOT NULL
), gaps AS (
    SELECT e.*, (epoch_us(e.event_timestamp) - epoch_us((
        SELECT max(b.event_timestamp) FROM ev b
        WHERE b.invocation_id = e.invocation_id AND b.event_timestamp < e.event_timestamp))) / 1e6 AS s
    FROM ev e
)
SELECT model_schema, model_name, count(*) AS builds, sum(s) AS total_seconds, avg(s) AS mean_seconds, max(s) AS max_seconds
FROM gaps WHERE s IS NOT NULL
GROUP BY model_schema, model_name
