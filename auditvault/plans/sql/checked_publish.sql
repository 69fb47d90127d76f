WITH delivered AS (
    SELECT model_schema, model_name, count(*) AS n, sum(CASE WHEN status = '' THEN 1 ELSE 0 END) AS blank,
           CASE WHEN bool_and(invocation_id IS NULL) THEN 1 ELSE 0 END AS nameless
    FROM backfill_rows GROUP BY ALL
)
SELECT d.model_schema, d.model_name, CAST(blank AS BIGINT) AS empty_status_failures, CAST(nameless AS BIGINT) AS run_id_failures,
       blank + nameless = 0 AS published, h.n AS initial_row_count, d.n AS delivered_row_count,
       CAST(h.n + CASE WHEN blank + nameless = 0 THEN d.n ELSE 0 END AS BIGINT) AS final_row_count
FROM delivered d,
LATERAL (SELECT count(*) AS n FROM model_rows m WHERE m.model_schema = d.model_schema AND m.model_name = d.model_name) h
