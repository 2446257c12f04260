-- Hourly per-operation rollup straight from raw rows.
SELECT project_id, time_bucket, operation_name,
       avg(latency) AS latency_avg,
       round(quantile_cont(latency, 0.9), 1) AS latency_p90,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
FROM (SELECT project_id, date_trunc('hour', "timestamp") AS time_bucket, coalesce(operation_name, parameterized_query_hash) AS operation_name, latency, error FROM operation_logs)
GROUP BY 1, 2, 3
