WITH roles AS (
    SELECT project_name AS name, project_version AS version, event_timestamp AS t FROM invocation_stage
    UNION ALL
    SELECT package_name, package_version, event_timestamp FROM invocation_stage
), h_inv AS (
    SELECT md5(coalesce(invocation_id, '')) AS h, invocation_id FROM invocation_stage GROUP BY invocation_id
), h_mod AS (
    SELECT md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS h, model_schema, model_name
    FROM invocation_stage GROUP BY model_schema, model_name
), h_proj AS (
    SELECT md5(coalesce(name, '')) AS h, name FROM roles GROUP BY name
), run_one AS (
    SELECT md5(coalesce(invocation_id, '')) AS k, event_timestamp AS t,
           max(md5(concat_ws('-', coalesce(flag_strict_mode, ''), coalesce(flag_non_destructive, ''),
                                  coalesce(flag_full_refresh, ''), coalesce(engine_version, '')))) AS d
    FROM invocation_stage GROUP BY 1, 2
), run_sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM run_one) WHERE p IS NULL OR p <> d
), proj_one AS (
    SELECT md5(coalesce(name, '')) AS k, t, max(md5(coalesce(version, ''))) AS d FROM roles GROUP BY 1, 2
), proj_sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY k ORDER BY t) AS p FROM proj_one) WHERE p IS NULL OR p <> d
), link AS (
    SELECT md5(coalesce(invocation_id, '')) AS i, md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS m,
           md5(coalesce(project_name, '')) AS p, md5(coalesce(package_name, '')) AS q
    FROM invocation_stage
), results AS (
    SELECT 'hub_key_unique' AS check_name,
           (SELECT count(*) FROM (SELECT invocation_id FROM h_inv GROUP BY 1 HAVING count(*) > 1))
         + (SELECT count(*) FROM (SELECT model_schema, model_name FROM h_mod GROUP BY 1, 2 HAVING count(*) > 1))
         + (SELECT count(*) FROM (SELECT name FROM h_proj GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'hub_hash_unique',
           (SELECT count(*) FROM (SELECT h FROM h_inv GROUP BY 1 HAVING count(*) > 1))
         + (SELECT count(*) FROM (SELECT h FROM h_mod GROUP BY 1 HAVING count(*) > 1))
         + (SELECT count(*) FROM (SELECT h FROM h_proj GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'link_orphans',
           (SELECT count(*) FROM link WHERE i NOT IN (SELECT h FROM h_inv))
         + (SELECT count(*) FROM link WHERE m NOT IN (SELECT h FROM h_mod))
         + (SELECT count(*) FROM link WHERE p NOT IN (SELECT h FROM h_proj))
         + (SELECT count(*) FROM link WHERE q NOT IN (SELECT h FROM h_proj))
    UNION ALL
    SELECT 'sat_adjacent_equal',
           (SELECT count(*) FROM (SELECT d, lag(d) OVER (PARTITION BY k ORDER BY t) AS pr FROM run_sat) WHERE pr = d)
         + (SELECT count(*) FROM (SELECT d, lag(d) OVER (PARTITION BY k ORDER BY t) AS pr FROM proj_sat) WHERE pr = d)
    UNION ALL
    SELECT 'sat_orphans',
           (SELECT count(*) FROM run_sat WHERE k NOT IN (SELECT h FROM h_inv))
         + (SELECT count(*) FROM proj_sat WHERE k NOT IN (SELECT h FROM h_proj))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
