WITH r AS (
    SELECT md5(coalesce(invocation_id, '')) AS k,
           flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
           md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                              coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS d,
           event_timestamp AS t
    FROM invocation_stage
), one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY k, t ORDER BY d DESC, flag_strict_mode DESC NULLS LAST,
               flag_non_destructive DESC NULLS LAST, flag_full_refresh DESC NULLS LAST, engine_version DESC NULLS LAST) AS rn
        FROM r
    ) WHERE rn = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY t) - row_number() OVER (PARTITION BY k, d ORDER BY t) AS grp
    FROM one
)
SELECT k AS invocation_hsh,
       arg_min_null(flag_strict_mode, t) AS flag_strict_mode, arg_min_null(flag_non_destructive, t) AS flag_non_destructive,
       arg_min_null(flag_full_refresh, t) AS flag_full_refresh, arg_min_null(engine_version, t) AS engine_version,
       d AS diff_hsh, min(t) AS load_dte, 'load-0001' AS invocation_id
FROM islands
GROUP BY k, d, grp
