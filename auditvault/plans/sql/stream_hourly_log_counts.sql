SELECT project_name, date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS events, CAST(coalesce(sum(invocation_row_count), 0) AS BIGINT) AS rows_inserted
FROM invocation_stage
GROUP BY 1, 2
