SELECT md5(coalesce(invocation_id, '')) AS invocation_hsh, invocation_id, min(event_timestamp) AS load_dte
FROM invocation_stage
GROUP BY invocation_id
