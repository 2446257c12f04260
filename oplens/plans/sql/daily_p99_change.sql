-- Day-over-day change of exact p99 latency per project and operation.
WITH d AS (SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation_name, CAST("timestamp" AS DATE) AS day,
                  round(quantile_cont(latency, 0.99), 2) AS p99
           FROM operation_logs GROUP BY 1, 2, 3)
SELECT d.project_id, d.operation_name, d.day, d.p99, p.p99 AS prev_p99,
       CASE WHEN p.p99 <> 0 THEN d.p99 / p.p99 END AS ratio
FROM d LEFT JOIN d AS p ON p.project_id = d.project_id AND p.operation_name = d.operation_name
                       AND p.day = d.day - INTERVAL 1 DAY
