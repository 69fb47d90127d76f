SELECT table_name, CAST(0 AS BIGINT) AS rows_appended
FROM (VALUES ('h_invocation'), ('h_model'), ('h_project'), ('l_invocation_history'),
             ('s_invocation_details'), ('s_project_details')) AS t(table_name)
