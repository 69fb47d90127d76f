WITH ordered AS (
    SELECT model_schema, model_name, column_name, event_timestamp, empty_row_count, unique_value_count,
           lag(empty_row_count) OVER w AS pe, lag(unique_value_count) OVER w AS pu
    FROM column_stage
    WHERE empty_row_count IS NOT NULL AND unique_value_count IS NOT NULL
    WINDOW w AS (PARTITION BY model_schema, model_name, column_name
                 ORDER BY event_timestamp, empty_row_count, unique_value_count,
                          data_type_name NULLS FIRST, invocation_id NULLS FIRST)
)
SELECT model_schema, model_name, column_name, event_timestamp,
       pe AS previous_empty_row_count, empty_row_count, pu AS previous_unique_value_count, unique_value_count
FROM ordered
WHERE pe IS NOT NULL
  AND (empty_row_count > pe * 2.0 OR empty_row_count * 2.0 < pe
       OR unique_value_count > pu * 2.0 OR unique_value_count * 2.0 < pu)
