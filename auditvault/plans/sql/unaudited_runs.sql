SELECT m.invocation_id, m.model_schema, m.model_name, CAST(count(*) AS BIGINT) AS rows_written
FROM model_rows m
WHERE m.invocation_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invocation_stage s WHERE s.invocation_id = m.invocation_id)
GROUP BY m.invocation_id, m.model_schema, m.model_name
