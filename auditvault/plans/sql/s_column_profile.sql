WITH keyed AS (
    SELECT md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''), coalesce(column_name, ''))) AS column_hsh,
           model_schema, model_name, column_name, data_type_name, empty_row_count, unique_value_count,
           md5(concat_ws('-', coalesce(data_type_name, ''), coalesce(CAST(empty_row_count AS VARCHAR), ''),
                              coalesce(CAST(unique_value_count AS VARCHAR), ''))) AS diff_hsh,
           event_timestamp AS load_dte
    FROM column_stage
), one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY column_hsh, load_dte
                                     ORDER BY diff_hsh DESC, model_schema DESC NULLS LAST, model_name DESC NULLS LAST,
                                              column_name DESC NULLS LAST, data_type_name DESC NULLS LAST,
                                              empty_row_count DESC NULLS LAST, unique_value_count DESC NULLS LAST) AS rn
        FROM keyed
    ) WHERE rn = 1
), marked AS (
    SELECT *, lag(diff_hsh) OVER (PARTITION BY column_hsh ORDER BY load_dte) AS p FROM one
)
SELECT column_hsh, model_schema, model_name, column_name, data_type_name, empty_row_count, unique_value_count,
       diff_hsh, load_dte
FROM marked
WHERE p IS NULL OR p <> diff_hsh
