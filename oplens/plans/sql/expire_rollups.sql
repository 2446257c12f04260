-- Five-minute buckets still within one day of 2040-03-15 12:00:00.
SELECT project_id, make_timestamp((epoch_us("timestamp") // 300000000) * 300000000) AS time_bucket, count(*) AS "count", max(latency) AS latency_max
FROM operation_logs GROUP BY 1, 2
HAVING make_timestamp((epoch_us("timestamp") // 300000000) * 300000000) + INTERVAL 1 DAY > TIMESTAMP '2040-03-15 12:00:00'
