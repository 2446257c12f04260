-- The ten five-minute buckets with most failures per project.
SELECT project_id, CAST(rank AS INTEGER) AS rank, time_bucket, err_count, "count", err_count / "count" AS error_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY err_count DESC, time_bucket ASC) AS rank
  FROM (SELECT project_id, make_timestamp((epoch_us("timestamp") // 300000000) * 300000000) AS time_bucket, count(*) FILTER (WHERE error IS NOT NULL) AS err_count, count(*) AS "count"
        FROM operation_logs GROUP BY 1, 2) WHERE err_count > 0)
WHERE rank <= 10
