WITH early AS (
    SELECT * FROM invocation_stage WHERE staged_at < TIMESTAMP '2026-01-06 00:00:00'
), hi AS (
    SELECT DISTINCT md5(coalesce(invocation_id, '')) AS h, invocation_id FROM early
), hm AS (
    SELECT DISTINCT md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS h, model_schema, model_name FROM early
), hp AS (
    SELECT DISTINCT md5(coalesce(n, '')) AS h, n FROM (
        SELECT project_name AS n FROM early UNION ALL SELECT package_name FROM early)
), link AS (
    SELECT md5(concat_ws('-', coalesce(invocation_id, ''), coalesce(model_schema, ''), coalesce(model_name, ''),
                              coalesce(project_name, ''), coalesce(package_name, ''))) AS invocation_history_hsh,
           md5(coalesce(invocation_id, '')) AS invocation_hsh,
           md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS model_hsh,
           md5(coalesce(project_name, '')) AS project_hsh,
           md5(coalesce(package_name, '')) AS package_hsh,
           event_timestamp AS load_dte
    FROM invocation_stage
)
SELECT l.invocation_history_hsh, l.invocation_hsh, l.model_hsh, l.project_hsh, l.package_hsh, l.load_dte,
       hi.invocation_id, hm.model_schema, hm.model_name, hp.n AS project_name, hk.n AS package_name,
       hi.h IS NULL AS invocation_orphan, hm.h IS NULL AS model_orphan,
       hp.h IS NULL AS project_orphan, hk.h IS NULL AS package_orphan
FROM link l
LEFT JOIN hi ON l.invocation_hsh = hi.h
LEFT JOIN hm ON l.model_hsh = hm.h
LEFT JOIN hp ON l.project_hsh = hp.h
LEFT JOIN hp AS hk ON l.package_hsh = hk.h
