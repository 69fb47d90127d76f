WITH roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t, staged_at FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp, staged_at FROM invocation_stage
), h AS (
    SELECT md5(coalesce(name, '')) AS k, version, md5(coalesce(version, '')) AS d, t, staged_at FROM roles
), stored_states AS (
    SELECT k, t, max(d) AS d FROM h WHERE staged_at < TIMESTAMP '2026-02-16 00:00:00' GROUP BY k, t
), sat AS (
    SELECT k, t, d FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM stored_states)
    WHERE p IS NULL OR p <> d
), cur AS (
    SELECT k, max(t) AS hw FROM sat GROUP BY k
), batch AS (
    SELECT k, t, max(d) AS d, arg_max_null(version, d) AS version
    FROM h WHERE staged_at >= TIMESTAMP '2026-02-14 00:00:00' GROUP BY k, t
), behind AS (
    SELECT b.* FROM batch b JOIN cur c ON b.k = c.k WHERE b.t <= c.hw
), found AS (
    SELECT b.k, b.version, b.d, b.t, s.d AS sd
    FROM behind b ASOF LEFT JOIN sat s ON b.k = s.k AND b.t >= s.t
)
SELECT k AS project_hsh, version AS project_version, d AS diff_hsh, t AS load_dte, sd AS stored_diff_hsh
FROM found
WHERE sd IS NULL OR sd <> d
