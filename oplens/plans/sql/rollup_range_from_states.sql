WITH picked AS (
  SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation_name, "timestamp"::DATE AS day,
         latency, error
  FROM operation_logs WHERE "timestamp" >= '2040-02-29 22:00:00' AND "timestamp" < '2040-03-10 05:00:00')
SELECT CASE grouping(project_id, operation_name, day) WHEN 7 THEN 'all' WHEN 3 THEN 'project' WHEN 5 THEN 'operation'
       ELSE 'project_day' END AS "grouping", project_id, operation_name, day, avg(latency) AS latency_avg,
       quantile_cont(latency, 0.9) AS latency_p90, quantile_cont(latency, 0.99) AS latency_p99,
       count(error) AS err_count, count(*) AS count
FROM picked GROUP BY GROUPING SETS ((), (project_id), (operation_name), (project_id, day)) HAVING count(*) > 0
