SELECT 'assert_equal' AS check_name, CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM invocation_stage WHERE initial_row_count + invocation_row_count <> final_row_count
