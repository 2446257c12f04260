-- Payload size statistics per project.
SELECT project_id,
       count(*) FILTER (WHERE request_size IS NULL) AS request_missing,
       CAST(coalesce(sum(request_size), 0) AS DECIMAL(38,0)) AS request_total, avg(request_size) AS request_avg,
       count(*) FILTER (WHERE response_size IS NULL) AS response_missing,
       CAST(coalesce(sum(response_size), 0) AS DECIMAL(38,0)) AS response_total, avg(response_size) AS response_avg,
       max(response_size) AS response_max, round(quantile_cont(response_size, 0.99), 2) AS response_p99
FROM operation_logs GROUP BY 1
