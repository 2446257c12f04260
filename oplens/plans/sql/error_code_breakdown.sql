-- Failed operations per project and error code.
SELECT project_id, error_code, count(*) AS errors, count(DISTINCT coalesce(operation_name, parameterized_query_hash)) AS operations,
       max("timestamp") AS last_seen
FROM operation_logs WHERE error IS NOT NULL GROUP BY 1, 2
