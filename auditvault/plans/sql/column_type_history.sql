WITH per_instant AS (
    SELECT model_schema, model_name, column_name, event_timestamp AS t, max(data_type_name) AS v
    FROM column_stage WHERE data_type_name IS NOT NULL GROUP BY 1, 2, 3, 4
), marked AS (
    SELECT *, lag(v) OVER (PARTITION BY model_schema, model_name, column_name ORDER BY t) AS p FROM per_instant
)
SELECT model_schema, model_name, column_name, v AS data_type_name, t AS valid_from FROM marked WHERE p IS NULL OR p <> v
