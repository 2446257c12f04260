WITH l AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS m5, date_trunc('hour', "timestamp") AS h1,
         coalesce(operation_name, parameterized_query_hash) AS op FROM hot_tenant_logs)
SELECT '5m' AS rollup, project_id, m5 AS time_bucket, NULL AS operation_name,
       avg(request_size), avg(response_size), max(response_size), quantile_cont(response_size, 0.9), quantile_cont(response_size, 0.99),
       avg(latency) AS latency_avg, max(latency) AS latency_max,
       quantile_cont(latency, 0.9) AS latency_p90, quantile_cont(latency, 0.99) AS latency_p99,
       count(error) AS err_count, count(*) AS count
FROM l GROUP BY project_id, m5
 UNION ALL SELECT '1h' AS rollup, project_id, h1 AS time_bucket, NULL AS operation_name,
       avg(request_size), avg(response_size), max(response_size), quantile_cont(response_size, 0.9), quantile_cont(response_size, 0.99),
       avg(latency) AS latency_avg, max(latency) AS latency_max,
       quantile_cont(latency, 0.9) AS latency_p90, quantile_cont(latency, 0.99) AS latency_p99,
       count(error) AS err_count, count(*) AS count
FROM l GROUP BY project_id, h1
 UNION ALL SELECT '5m_per_op' AS rollup, project_id, m5 AS time_bucket, op AS operation_name,
       NULL, NULL, NULL, NULL, NULL, avg(latency) AS latency_avg, NULL AS latency_max,
       quantile_cont(latency, 0.9) AS latency_p90, quantile_cont(latency, 0.99) AS latency_p99,
       count(error) AS err_count, count(*) AS count
FROM l GROUP BY project_id, m5, op
 UNION ALL SELECT '1h_per_op' AS rollup, project_id, h1 AS time_bucket, op AS operation_name,
       NULL, NULL, NULL, NULL, NULL, avg(latency) AS latency_avg, NULL AS latency_max,
       quantile_cont(latency, 0.9) AS latency_p90, quantile_cont(latency, 0.99) AS latency_p99,
       count(error) AS err_count, count(*) AS count
FROM l GROUP BY project_id, h1, op
