WITH latest AS (
    SELECT model_schema, model_name, final_row_count, event_timestamp AS logged_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY model_schema, model_name
                                     ORDER BY event_timestamp DESC, final_row_count DESC) AS rn
        FROM invocation_stage WHERE final_row_count IS NOT NULL
    ) WHERE rn = 1
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY final_row_count DESC, model_schema ASC NULLS FIRST, model_name ASC NULLS FIRST) AS INTEGER) AS rank,
           model_schema, model_name, final_row_count, logged_at
    FROM latest
)
SELECT * FROM ranked WHERE rank <= 20
