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
), names AS (
    SELECT md5(coalesce(name, '')) AS k, min(name) AS name FROM roles GROUP BY 1
)
SELECT s.k AS project_hsh, n.name AS project_name, arg_max_null(s.version, s.t) AS project_version,
       arg_max_null(s.d, s.t) AS diff_hsh, max(s.t) AS load_dte
FROM sat s LEFT JOIN names n ON s.k = n.k
GROUP BY s.k, n.name
