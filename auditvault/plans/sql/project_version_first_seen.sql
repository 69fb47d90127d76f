SELECT project_name AS name, project_version AS version, min(event_timestamp) AS first_seen FROM invocation_stage GROUP BY 1, 2
UNION
SELECT package_name, package_version, min(event_timestamp) FROM invocation_stage GROUP BY 1, 2
