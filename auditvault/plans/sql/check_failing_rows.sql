SELECT 'assert_equal' AS check_name, CAST(NULL AS BIGINT) AS row_id, invocation_id, model_schema, model_name, event_timestamp
FROM invocation_stage WHERE initial_row_count + invocation_row_count <> final_row_count
UNION ALL
SELECT 'not_empty_string', row_id, invocation_id, model_schema, model_name, NULL FROM model_rows WHERE status = ''
UNION ALL
SELECT 'expression_is_true', id, NULL, NULL, NULL, NULL FROM assertion_rows WHERE NOT (col_a + col_b = 1)
