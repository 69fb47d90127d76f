WITH pts AS (
    SELECT DISTINCT model_schema, model_name, event_timestamp, final_row_count,
           (epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2026-01-05 00:00:00')) / 86400e6 AS x,
           CAST(final_row_count AS DOUBLE) AS y
    FROM invocation_stage WHERE final_row_count IS NOT NULL
), line AS (
    SELECT model_schema, model_name, regr_slope(y, x) AS a, regr_intercept(y, x) AS b
    FROM pts GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
), placed AS (
    SELECT p.*, a * x + b AS expected_rows, sqrt(avg(pow(y - (a * x + b), 2)) OVER (PARTITION BY p.model_schema, p.model_name)) AS spread
    FROM pts p JOIN line l ON p.model_schema IS NOT DISTINCT FROM l.model_schema AND p.model_name = l.model_name
)
SELECT model_schema, model_name, event_timestamp, final_row_count, expected_rows, (y - expected_rows) / spread AS deviation
FROM placed WHERE abs(y - expected_rows) > 3 * spread AND abs(y - expected_rows) >= 1
