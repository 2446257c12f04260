-- Hourly project figures over migrated legacy rows and current rows.
WITH allrows AS (
  SELECT project_id, make_timestamp(CAST(floor(epoch_us(time) / 1000000) * 1000000 AS BIGINT)) AS "timestamp",
         coalesce(CAST(round(execution_time * 1000) AS BIGINT), 0) AS latency, error
  FROM legacy_operation_logs
  UNION ALL SELECT project_id, "timestamp", latency, error FROM operation_logs)
SELECT project_id, date_trunc('hour', "timestamp") AS time_bucket, count(*) AS "count",
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, avg(latency) AS latency_avg,
       max(latency) AS latency_max, round(quantile_cont(latency, 0.99), 2) AS latency_p99
FROM allrows GROUP BY 1, 2
