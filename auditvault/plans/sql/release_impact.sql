WITH e AS (
    SELECT * FROM invocation_stage WHERE package_name IS NOT NULL
), kept AS (
    SELECT package_name, event_timestamp AS t, max(package_version) AS v FROM e WHERE package_version IS NOT NULL GROUP BY 1, 2
), changed AS (
    SELECT * FROM (SELECT *, lag(v) OVER (PARTITION BY package_name ORDER BY t) AS p FROM kept) WHERE p IS NOT NULL AND p <> v
), release AS (
    SELECT *, lead(t) OVER (PARTITION BY package_name ORDER BY t) AS until FROM changed
)
SELECT r.package_name, r.t AS released_at, r.p AS previous_version, r.v AS package_version, e.model_schema, e.model_name,
       arg_max(e.final_row_count, (e.event_timestamp, e.final_row_count)) FILTER (WHERE e.event_timestamp < r.t) AS rows_before,
       arg_min(e.final_row_count, (e.event_timestamp, -e.final_row_count)) FILTER (WHERE e.event_timestamp >= r.t) AS rows_after
FROM release r JOIN e ON e.package_name = r.package_name AND (r.until IS NULL OR e.event_timestamp < r.until)
GROUP BY ALL
HAVING rows_before IS NOT NULL AND rows_after IS NOT NULL
