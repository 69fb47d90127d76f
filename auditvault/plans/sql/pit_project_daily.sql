WITH roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp FROM invocation_stage
), one AS (
    SELECT md5(coalesce(name, '')) AS k, t, max(md5(coalesce(version, ''))) AS d,
           arg_max_null(version, md5(coalesce(version, ''))) AS version
    FROM roles GROUP BY 1, 2
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM one) WHERE p IS NULL OR p <> d
), spine AS (
    SELECT k, CAST(g.as_of AS TIMESTAMP) AS as_of
    FROM (SELECT DISTINCT md5(coalesce(name, '')) AS k FROM roles) keys,
         generate_series(TIMESTAMP '2026-01-06 00:00:00', TIMESTAMP '2026-04-01 00:00:00', INTERVAL 1 DAY) AS g(as_of)
)
SELECT sp.k AS project_hsh, sp.as_of, s.version AS project_version, s.d AS diff_hsh, s.t AS load_dte
FROM spine sp ASOF LEFT JOIN sat s ON sp.k = s.k AND sp.as_of >= s.t
