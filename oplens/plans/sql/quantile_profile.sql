-- Exact latency quantiles per project and day.
SELECT project_id, CAST("timestamp" AS DATE) AS day, count(latency) AS n,
       round(quantile_cont(latency, 0.5), 1) AS p50, round(quantile_cont(latency, 0.9), 1) AS p90,
       round(quantile_cont(latency, 0.95), 2) AS p95, round(quantile_cont(latency, 0.99), 2) AS p99
FROM operation_logs GROUP BY 1, 2
