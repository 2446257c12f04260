-- Daily per-operation latency figures over a bucket-aligned range.
SELECT project_id, operation_name, day, avg(latency) AS latency_avg,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
FROM (SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation_name, CAST("timestamp" AS DATE) AS day, latency, error
      FROM operation_logs
      WHERE "timestamp" >= TIMESTAMP '2040-02-20 00:00:00' AND "timestamp" < TIMESTAMP '2040-03-06 00:00:00')
GROUP BY 1, 2, 3
