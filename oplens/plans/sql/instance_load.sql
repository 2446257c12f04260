-- Load per server instance and hour.
SELECT instance_uid, date_trunc('hour', "timestamp") AS time_bucket, count(*) AS "count", count(DISTINCT project_id) AS projects,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, avg(latency) AS latency_avg, max(latency) AS latency_max
FROM operation_logs GROUP BY 1, 2
