-- Five-minute project rollup straight from raw rows.
SELECT project_id, make_timestamp((epoch_us("timestamp") // 300000000) * 300000000) AS time_bucket,
       avg(request_size) AS request_size_avg, avg(response_size) AS response_size_avg,
       max(response_size) AS response_size_max,
       round(quantile_cont(response_size, 0.9), 1) AS response_size_p90,
       round(quantile_cont(response_size, 0.99), 2) AS response_size_p99,
       avg(latency) AS latency_avg, max(latency) AS latency_max,
       round(quantile_cont(latency, 0.9), 1) AS latency_p90,
       round(quantile_cont(latency, 0.99), 2) AS latency_p99,
       count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
FROM operation_logs GROUP BY 1, 2
