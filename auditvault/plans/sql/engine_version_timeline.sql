WITH per_instant AS (
    SELECT project_name, event_timestamp AS t, max(engine_version) AS v
    FROM invocation_stage WHERE engine_version IS NOT NULL GROUP BY 1, 2
), marked AS (
    SELECT *, lag(v) OVER (PARTITION BY project_name ORDER BY t) AS p FROM per_instant
)
SELECT project_name, v AS engine_version, t AS valid_from FROM marked WHERE p IS NULL OR p <> v
