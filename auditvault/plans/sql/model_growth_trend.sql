WITH pts AS (
    SELECT DISTINCT model_schema, model_name, event_timestamp, final_row_count
    FROM invocation_stage WHERE final_row_count IS NOT NULL
), xy AS (
    SELECT model_schema, model_name,
           (epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2026-01-05 00:00:00')) / 86400e6 AS x,
           CAST(final_row_count AS DOUBLE) AS y
    FROM pts
)
SELECT model_schema, model_name, CAST(count(*) AS BIGINT) AS points,
       regr_slope(y, x) AS slope_rows_per_day, regr_intercept(y, x) AS intercept_rows,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM xy
GROUP BY model_schema, model_name
HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
