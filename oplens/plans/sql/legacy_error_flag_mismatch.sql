-- Legacy rows whose error flag disagrees with the presence of an error.
SELECT project_id, count(*) AS "rows",
       count(*) FILTER (WHERE is_error AND error IS NULL) AS flagged_without_error,
       count(*) FILTER (WHERE NOT is_error AND error IS NOT NULL) AS error_without_flag,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors_after_migration
FROM legacy_operation_logs GROUP BY 1
