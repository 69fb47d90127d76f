WITH per_instant AS (
    SELECT project_name, package_name, event_timestamp AS t, max(package_version) AS v
    FROM invocation_stage
    WHERE package_name IS NOT NULL AND package_version IS NOT NULL AND package_name <> project_name
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, lag(v) OVER (PARTITION BY project_name, package_name ORDER BY t) AS p FROM per_instant
)
SELECT project_name, package_name, v AS package_version, t AS valid_from FROM marked WHERE p IS NULL OR p <> v
