SELECT model_schema, model_name, column_name, data_type_name, empty_row_count, unique_value_count,
       event_timestamp AS profiled_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_schema, model_name, column_name
                                 ORDER BY event_timestamp DESC NULLS LAST, empty_row_count DESC NULLS LAST,
                                          unique_value_count DESC NULLS LAST, data_type_name DESC NULLS LAST) AS rn
    FROM column_stage
) WHERE rn = 1
