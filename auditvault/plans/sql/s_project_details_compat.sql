WITH seen AS (
    SELECT project_name AS name, project_version AS version, min(event_timestamp) AS t FROM invocation_stage GROUP BY 1, 2
    UNION
    SELECT package_name, package_version, min(event_timestamp) FROM invocation_stage GROUP BY 1, 2
), h AS (
    SELECT md5(coalesce(name, '')) AS k, version, md5(coalesce(version, '')) AS d, t FROM seen
), marked AS (
    SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t, d) AS prev FROM h
)
SELECT k AS project_hsh, version AS project_version, d AS diff_hsh, t AS load_dte, 'load-0001' AS invocation_id
FROM marked
WHERE prev IS NULL OR prev <> d
