WITH runs AS (
    SELECT invocation_id, min(project_name) AS project_name, min(event_timestamp) AS s, max(event_timestamp) AS e
    FROM invocation_stage WHERE invocation_id IS NOT NULL GROUP BY invocation_id
), days AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS DATE) AS day FROM runs
), instants AS (
    SELECT DISTINCT project_name, day, greatest(s, CAST(day AS TIMESTAMP)) AS t FROM days
), active AS (
    SELECT i.project_name, i.day, i.t, count(*) AS n
    FROM instants i JOIN runs r ON r.project_name = i.project_name AND i.t BETWEEN r.s AND r.e
    GROUP BY ALL
)
SELECT project_name, day, n AS peak_runs, t AS peak_at
FROM active QUALIFY row_number() OVER (PARTITION BY project_name, day ORDER BY n DESC, t) = 1
