WITH keyed AS (
  SELECT project_id, coalesce(operation_name, parameterized_query_hash) AS operation,
         time_bucket(INTERVAL 5 MINUTE, timestamp) AS m, date_trunc('hour', timestamp) AS h,
         project_id = '3f6b2c1e-8d4a-4b7e-9c21-6a0d5e7f9b13' AS erased
  FROM operation_logs),
keys AS (
  SELECT 'raw' AS table_name, erased FROM keyed
  UNION ALL SELECT '5m', erased FROM (SELECT DISTINCT project_id, m, erased FROM keyed)
  UNION ALL SELECT '1h', erased FROM (SELECT DISTINCT project_id, h, erased FROM keyed)
  UNION ALL SELECT '5m_per_op', erased FROM (SELECT DISTINCT project_id, m, operation, erased FROM keyed)
  UNION ALL SELECT '1h_per_op', erased FROM (SELECT DISTINCT project_id, h, operation, erased FROM keyed))
SELECT table_name, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_left
FROM keys GROUP BY table_name
