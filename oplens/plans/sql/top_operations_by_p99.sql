-- The ten operations with the highest exact p99 latency per project.
SELECT project_id, CAST(rank AS INTEGER) AS rank, operation_name, latency_p99, "count", err_count FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY latency_p99 DESC, "count" DESC, operation_name ASC) AS rank
  FROM (SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation_name, round(quantile_cont(latency, 0.99), 2) AS latency_p99,
               count(*) AS "count", count(*) FILTER (WHERE error IS NOT NULL) AS err_count
        FROM operation_logs GROUP BY 1, 2))
WHERE rank <= 10
