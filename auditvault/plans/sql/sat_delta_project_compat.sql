WITH stored_seen AS (
    SELECT project_name AS name, project_version AS version, min(event_timestamp) AS t
    FROM invocation_stage WHERE staged_at < TIMESTAMP '2026-02-16 00:00:00' GROUP BY 1, 2
    UNION
    SELECT package_name, package_version, min(event_timestamp)
    FROM invocation_stage WHERE staged_at < TIMESTAMP '2026-02-16 00:00:00' GROUP BY 1, 2
), stored_h AS (
    SELECT md5(coalesce(name, '')) AS k, md5(coalesce(version, '')) AS d, t FROM stored_seen
), sat AS (
    SELECT k, d, t FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t, d) AS p FROM stored_h)
    WHERE p IS NULL OR p <> d
), cur AS (
    SELECT DISTINCT s.k, s.d FROM sat s JOIN (SELECT k, max(t) AS t FROM sat GROUP BY k) m ON s.k = m.k AND s.t = m.t
), batch_seen AS (
    SELECT project_name AS name, project_version AS version, min(event_timestamp) AS t
    FROM invocation_stage WHERE staged_at >= TIMESTAMP '2026-02-14 00:00:00' GROUP BY 1, 2
    UNION
    SELECT package_name, package_version, min(event_timestamp)
    FROM invocation_stage WHERE staged_at >= TIMESTAMP '2026-02-14 00:00:00' GROUP BY 1, 2
), batch AS (
    SELECT md5(coalesce(name, '')) AS k, version, md5(coalesce(version, '')) AS d, t FROM batch_seen
), guarded AS (
    SELECT * FROM batch b WHERE NOT EXISTS (SELECT 1 FROM sat s WHERE s.k = b.k AND s.t = b.t)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY t, d) - row_number() OVER (PARTITION BY k, d ORDER BY t) AS grp
    FROM guarded
), groups AS (
    SELECT k, d, arg_min_null(version, t) AS version, min(t) AS t FROM islands GROUP BY k, d, grp
)
SELECT g.k AS project_hsh, g.version AS project_version, g.d AS diff_hsh, g.t AS load_dte, 'load-0002' AS invocation_id
FROM groups g
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.k = g.k AND c.d = g.d)
