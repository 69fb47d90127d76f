SELECT 'row_id' AS column_name, 'bigint' AS data_type_name, count(*) FILTER (WHERE row_id IS NULL) AS empty_row_count, count(DISTINCT row_id) AS unique_value_count FROM model_rows
UNION ALL SELECT 'model_schema', 'string', count(*) FILTER (WHERE model_schema IS NULL OR model_schema = ''), count(DISTINCT model_schema) FROM model_rows
UNION ALL SELECT 'model_name', 'string', count(*) FILTER (WHERE model_name IS NULL OR model_name = ''), count(DISTINCT model_name) FROM model_rows
UNION ALL SELECT 'invocation_id', 'string', count(*) FILTER (WHERE invocation_id IS NULL OR invocation_id = ''), count(DISTINCT invocation_id) FROM model_rows
UNION ALL SELECT 'record_key', 'string', count(*) FILTER (WHERE record_key IS NULL OR record_key = ''), count(DISTINCT record_key) FROM model_rows
UNION ALL SELECT 'status', 'string', count(*) FILTER (WHERE status IS NULL OR status = ''), count(DISTINCT status) FROM model_rows
UNION ALL SELECT 'amount', 'decimal(18,2)', count(*) FILTER (WHERE amount IS NULL), count(DISTINCT amount) FROM model_rows
UNION ALL SELECT 'updated_at', 'timestamp_ntz', count(*) FILTER (WHERE updated_at IS NULL), count(DISTINCT updated_at) FROM model_rows
UNION ALL SELECT 'note', 'string', count(*) FILTER (WHERE note IS NULL OR note = ''), count(DISTINCT note) FROM model_rows
