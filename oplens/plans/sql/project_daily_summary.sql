-- Daily project figures from raw rows.
SELECT project_id, CAST("timestamp" AS DATE) AS day, count(*) AS "count",
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count,
       CAST(coalesce(sum(request_size), 0) AS DECIMAL(38,0)) AS request_bytes,
       CAST(coalesce(sum(response_size), 0) AS DECIMAL(38,0)) AS response_bytes,
       avg(latency) AS latency_avg, max(latency) AS latency_max,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99
FROM operation_logs GROUP BY 1, 2
