-- Share of failed operations per project and hour.
SELECT project_id, date_trunc('hour', "timestamp") AS time_bucket, count(*) AS "count",
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count,
       (count(*) FILTER (WHERE error IS NOT NULL)) / count(*) AS error_rate
FROM operation_logs GROUP BY 1, 2
