WITH rows AS (
  SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation_name, latency, error,
         timestamp >= TIMESTAMP '2040-03-07 14:00:00' AS later
  FROM operation_logs
  WHERE timestamp >= TIMESTAMP '2040-02-22 14:00:00' AND timestamp < TIMESTAMP '2040-03-14 14:00:00')
SELECT project_id, operation_name, count(*) FILTER (WHERE NOT later) AS count_before, count(*) FILTER (WHERE later) AS count_after,
       count(error) FILTER (WHERE NOT later) / nullif(count(*) FILTER (WHERE NOT later), 0) AS error_rate_before,
       count(error) FILTER (WHERE later) / nullif(count(*) FILTER (WHERE later), 0) AS error_rate_after,
       quantile_cont(latency::DOUBLE, 0.99) FILTER (WHERE NOT later) AS p99_before,
       quantile_cont(latency::DOUBLE, 0.99) FILTER (WHERE later) AS p99_after
FROM rows GROUP BY project_id, operation_name
