WITH h AS (
    SELECT md5(coalesce(invocation_id, '')) AS k,
           flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
           md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                              coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS d,
           event_timestamp AS t, staged_at
    FROM invocation_stage
), stored_states AS (
    SELECT k, t, max(d) AS d FROM h WHERE staged_at < TIMESTAMP '2026-02-16 00:00:00' GROUP BY k, t
), sat AS (
    SELECT k, t, d FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM stored_states)
    WHERE p IS NULL OR p <> d
), cur AS (
    SELECT k, max(t) AS hw, arg_max_null(d, t) AS sd FROM sat GROUP BY k
), batch AS (
    SELECT k, t, max(d) AS d,
           arg_max_null(flag_strict_mode, d) AS flag_strict_mode, arg_max_null(flag_non_destructive, d) AS flag_non_destructive,
           arg_max_null(flag_full_refresh, d) AS flag_full_refresh, arg_max_null(engine_version, d) AS engine_version
    FROM h WHERE staged_at >= TIMESTAMP '2026-02-14 00:00:00' GROUP BY k, t
), fresh AS (
    SELECT b.*, c.sd FROM batch b LEFT JOIN cur c ON b.k = c.k WHERE c.hw IS NULL OR b.t > c.hw
), marked AS (
    SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM fresh
)
SELECT k AS invocation_hsh, flag_strict_mode, flag_non_destructive, flag_full_refresh, engine_version,
       d AS diff_hsh, t AS load_dte, 'load-0002' AS invocation_id
FROM marked
WHERE (p IS NULL AND (sd IS NULL OR sd <> d)) OR (p IS NOT NULL AND p <> d)
