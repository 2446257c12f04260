-- The 100 newest rows by timestamp, then request id.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, request_id ASC) AS INTEGER) AS rank,
       "timestamp", request_id, project_id, latency
FROM operation_logs ORDER BY "timestamp" DESC, request_id ASC LIMIT 100
