-- Hourly project latency figures over all rows: what compacted states must give.
SELECT project_id, date_trunc('hour', "timestamp") AS time_bucket, avg(latency) AS latency_avg, max(latency) AS latency_max,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
FROM operation_logs GROUP BY 1, 2
