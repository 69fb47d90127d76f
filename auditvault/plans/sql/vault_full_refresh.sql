WITH run_rows AS (
    SELECT md5(coalesce(invocation_id, '')) AS k,
           md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                              coalesce(flag_full_refresh, ''), coalesce(engine_version, ''))) AS d,
           event_timestamp AS t
    FROM invocation_stage
), run_one AS (
    SELECT k, t, max(d) AS d FROM run_rows GROUP BY k, t
), roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp FROM invocation_stage
), proj_one AS (
    SELECT md5(coalesce(name, '')) AS k, t, max(md5(coalesce(version, ''))) AS d FROM roles GROUP BY 1, 2
)
SELECT 'h_invocation' AS table_name, count(*)::BIGINT AS row_count FROM (SELECT DISTINCT invocation_id FROM invocation_stage)
UNION ALL
SELECT 'h_model', count(*)::BIGINT FROM (SELECT DISTINCT model_schema, model_name FROM invocation_stage)
UNION ALL
SELECT 'h_project', count(*)::BIGINT FROM (SELECT DISTINCT name FROM roles)
UNION ALL
SELECT 'l_invocation_history', count(*)::BIGINT FROM invocation_stage
UNION ALL
SELECT 's_invocation_details', count(*)::BIGINT FROM (
    SELECT d, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM run_one) WHERE p IS NULL OR p <> d
UNION ALL
SELECT 's_project_details', count(*)::BIGINT FROM (
    SELECT d, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM proj_one) WHERE p IS NULL OR p <> d
