WITH roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp FROM invocation_stage
), one AS (
    SELECT md5(coalesce(name, '')) AS k, t, max(md5(coalesce(version, ''))) AS d,
           arg_max_null(version, md5(coalesce(version, ''))) AS version
    FROM roles
    GROUP BY 1, 2
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY t) - row_number() OVER (PARTITION BY k, d ORDER BY t) AS grp
    FROM one
)
SELECT k AS project_hsh, arg_min_null(version, t) AS project_version, d AS diff_hsh, min(t) AS load_dte,
       'load-0001' AS invocation_id
FROM islands
GROUP BY k, d, grp
