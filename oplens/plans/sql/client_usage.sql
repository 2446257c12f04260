-- Activity per project and client name.
SELECT project_id, client_name, count(*) AS "count", count(*) FILTER (WHERE error IS NOT NULL) AS err_count,
       count(DISTINCT instance_uid) AS instances, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM operation_logs GROUP BY 1, 2
