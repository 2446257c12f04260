-- Lifetime and traffic per websocket connection.
SELECT project_id, websocket_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(epoch(max("timestamp")) - epoch(min("timestamp")) AS BIGINT) AS duration_s, count(*) AS messages,
       count(DISTINCT ws_operation_id) AS ws_operations, count(*) FILTER (WHERE error IS NOT NULL) AS err_count
FROM operation_logs WHERE transport = 'ws' AND websocket_id IS NOT NULL GROUP BY 1, 2
