-- Distinct operations per project, named and unnamed.
SELECT project_id, count(DISTINCT coalesce(operation_name, parameterized_query_hash)) AS operations, count(DISTINCT operation_name) AS named,
       count(DISTINCT CASE WHEN operation_name IS NULL THEN parameterized_query_hash END) AS unnamed_hashes
FROM operation_logs GROUP BY 1
