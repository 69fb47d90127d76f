WITH r AS (
    SELECT md5(coalesce(invocation_id, '')) AS k,
           flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
           md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                              coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS d,
           event_timestamp AS t
    FROM invocation_stage
), marked AS (
    SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t, d) AS p FROM r
)
SELECT k AS invocation_hsh, flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
       d AS diff_hsh, t AS load_dte, 'load-0001' AS invocation_id
FROM marked
WHERE p IS NULL OR p <> d
