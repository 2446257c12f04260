-- Legacy rows in the 25-column layout.
SELECT project_id,
       make_timestamp(CAST(floor(epoch_us(time) / 1000000) * 1000000 AS BIGINT)) AS "timestamp",
       request_id, server_client_id, instance_uid, client_name, operation_type, operation_name, operation_id,
       transport, user_role AS role, query, coalesce(parameterized_query_hash, '') AS parameterized_query_hash,
       user_vars AS session_vars, CAST(request_size AS BIGINT) AS request_size,
       CAST(response_size AS BIGINT) AS response_size,
       coalesce(CAST(round(execution_time * 1000) AS BIGINT), 0) AS latency,
       CAST(round(request_read_time * 1000) AS BIGINT) AS request_read_time,
       error, error_code, http_info, websocket_id, ws_operation_id, kind, generated_sql
FROM legacy_operation_logs
