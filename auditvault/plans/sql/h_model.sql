SELECT md5(concat_ws('-', coalesce(model_schema, ''), coalesce(model_name, ''))) AS model_hsh,
       model_schema, model_name, min(event_timestamp) AS load_dte, 'load-0001' AS invocation_id
FROM invocation_stage
GROUP BY model_schema, model_name
