-- Split of operation types per project and day.
SELECT project_id, day, operation_type, "count", "count" / sum("count") OVER (PARTITION BY project_id, day) AS share, err_count
FROM (SELECT project_id, CAST("timestamp" AS DATE) AS day, operation_type, count(*) AS "count",
             count(*) FILTER (WHERE error IS NOT NULL) AS err_count
      FROM operation_logs GROUP BY 1, 2, 3)
