SELECT CAST(staged_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE staged_at > event_timestamp + INTERVAL 1 HOUR) AS BIGINT) AS late_rows,
       max(epoch_us(staged_at) - epoch_us(event_timestamp)) / 1e6 AS max_lag_seconds
FROM invocation_stage
GROUP BY 1
