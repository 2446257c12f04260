-- The twelve logical columns.
SELECT project_id, "timestamp", request_id, operation_type, operation_name, role, query, session_vars,
       request_size, response_size, latency, error
FROM operation_logs
