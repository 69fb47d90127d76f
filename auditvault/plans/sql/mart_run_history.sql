WITH r AS (
    SELECT md5(coalesce(invocation_id, '')) AS k,
           flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
           md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                              coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS d,
           event_timestamp AS t
    FROM invocation_stage
), run_one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY k, t ORDER BY d DESC, flag_strict_mode DESC NULLS LAST,
               flag_non_destructive DESC NULLS LAST, flag_full_refresh DESC NULLS LAST, engine_version DESC NULLS LAST) AS rn
        FROM r
    ) WHERE rn = 1
), run_sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM run_one) WHERE p IS NULL OR p <> d
), roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp FROM invocation_stage
), proj_one AS (
    SELECT md5(coalesce(name, '')) AS k, t, max(md5(coalesce(version, ''))) AS d,
           arg_max_null(version, md5(coalesce(version, ''))) AS version
    FROM roles GROUP BY 1, 2
), proj_sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM proj_one) WHERE p IS NULL OR p <> d
), hi AS (
    SELECT DISTINCT md5(coalesce(invocation_id, '')) AS h, invocation_id FROM invocation_stage
), hm AS (
    SELECT DISTINCT md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS h, model_schema, model_name
    FROM invocation_stage
), hp AS (
    SELECT DISTINCT md5(coalesce(name, '')) AS h, name FROM roles
), link AS (
    SELECT md5(coalesce(invocation_id, '')) AS invocation_hsh,
           md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS model_hsh,
           md5(coalesce(project_name, '')) AS project_hsh,
           md5(coalesce(package_name, '')) AS package_hsh,
           initial_row_count, invocation_row_count, final_row_count, event_timestamp AS load_dte
    FROM invocation_stage
), with_run AS (
    SELECT l.*, rs.flag_strict_mode, rs.flag_non_destructive, rs.flag_full_refresh, rs.engine_version
    FROM link l ASOF LEFT JOIN run_sat rs ON l.invocation_hsh = rs.k AND l.load_dte >= rs.t
), with_proj AS (
    SELECT w.*, ps.version AS project_version
    FROM with_run w ASOF LEFT JOIN proj_sat ps ON w.project_hsh = ps.k AND w.load_dte >= ps.t
), with_pkg AS (
    SELECT w.*, pk.version AS package_version
    FROM with_proj w ASOF LEFT JOIN proj_sat pk ON w.package_hsh = pk.k AND w.load_dte >= pk.t
)
SELECT hi.invocation_id, hm.model_schema, hm.model_name, hp.name AS project_name, hk.name AS package_name,
       w.initial_row_count, w.invocation_row_count, w.final_row_count, w.load_dte,
       w.flag_strict_mode, w.flag_non_destructive, w.flag_full_refresh, w.engine_version,
       w.project_version, w.package_version
FROM with_pkg w
LEFT JOIN hi ON w.invocation_hsh = hi.h
LEFT JOIN hm ON w.model_hsh = hm.h
LEFT JOIN hp ON w.project_hsh = hp.h
LEFT JOIN hp AS hk ON w.package_hsh = hk.h
