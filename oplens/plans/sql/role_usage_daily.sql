-- Rows, failures and mean latency per project, day and role.
SELECT project_id, CAST("timestamp" AS DATE) AS day, role, count(*) AS "count",
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, avg(latency) AS latency_avg
FROM operation_logs GROUP BY 1, 2, 3
