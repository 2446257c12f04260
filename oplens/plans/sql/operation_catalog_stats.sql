-- Usage of every catalog operation, unused entries included.
SELECT c.query_hash, c.operation_name, count(l.project_id) AS calls, count(DISTINCT l.project_id) AS projects,
       count(l.project_id) FILTER (WHERE l.error IS NOT NULL) AS err_count,
       round(quantile_cont(l.latency, 0.99), 2) AS latency_p99
FROM query_catalog c LEFT JOIN operation_logs l ON l.parameterized_query_hash = c.query_hash
GROUP BY 1, 2
