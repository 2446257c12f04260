-- Request ids seen more than once per tenant.
SELECT project_id, request_id, sum(c) AS copies, count(*) AS distinct_rows, min(first_seen) AS first_seen,
       max(last_seen) AS last_seen
FROM (SELECT *, count(*) AS c, min("timestamp") AS first_seen, max("timestamp") AS last_seen FROM (SELECT
        project_id, "timestamp", request_id, server_client_id, instance_uid, client_name, operation_type, operation_name,
        operation_id, transport, role, query, parameterized_query_hash, session_vars, request_size, response_size,
        latency, request_read_time, error, error_code, http_info, websocket_id, ws_operation_id, kind, generated_sql
        FROM operation_logs) GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(c) > 1
