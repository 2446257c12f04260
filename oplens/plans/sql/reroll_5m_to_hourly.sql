-- Hourly project figures from raw rows, which re-rolled five-minute states must equal.
SELECT project_id, date_trunc('hour', "timestamp") AS time_bucket,
       avg(request_size) AS request_size_avg, avg(response_size) AS response_size_avg,
       max(response_size) AS response_size_max,
       round(quantile_cont(response_size, 0.9), 1) AS response_size_p90,
       avg(latency) AS latency_avg, max(latency) AS latency_max,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
FROM operation_logs GROUP BY 1, 2
