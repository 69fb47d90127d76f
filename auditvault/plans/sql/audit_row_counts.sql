WITH per_run AS (
    SELECT model_schema, model_name, invocation_id, count(*) AS n FROM model_rows GROUP BY ALL
), totals AS (
    SELECT model_schema, model_name, sum(n) AS f FROM per_run GROUP BY ALL
)
SELECT p.model_schema, p.model_name, p.invocation_id,
       CAST(t.f - p.n AS BIGINT) AS initial_row_count, CAST(p.n AS BIGINT) AS invocation_row_count,
       CAST(t.f AS BIGINT) AS final_row_count
FROM per_run p JOIN totals t ON p.model_schema = t.model_schema AND p.model_name = t.model_name
WHERE p.invocation_id IS NOT NULL
