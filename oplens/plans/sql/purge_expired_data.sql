WITH keyed AS (
  SELECT project_id, timestamp AS t, coalesce(operation_name, parameterized_query_hash) AS operation,
         time_bucket(INTERVAL 5 MINUTE, timestamp) AS m, date_trunc('hour', timestamp) AS h
  FROM operation_logs),
keys AS (
  SELECT 'raw' AS table_name, t + INTERVAL 1 MONTH AS expires FROM keyed
  UNION ALL SELECT '5m', m + INTERVAL 1 DAY FROM (SELECT DISTINCT project_id, m FROM keyed)
  UNION ALL SELECT '1h', h + INTERVAL 1 MONTH FROM (SELECT DISTINCT project_id, h FROM keyed)
  UNION ALL SELECT '5m_per_op', m + INTERVAL 1 DAY FROM (SELECT DISTINCT project_id, m, operation FROM keyed)
  UNION ALL SELECT '1h_per_op', h + INTERVAL 1 MONTH FROM (SELECT DISTINCT project_id, h, operation FROM keyed)),
instants(as_of) AS (VALUES (TIMESTAMP '2040-03-15 12:00:00'), (TIMESTAMP '2040-03-20 00:00:00'), (TIMESTAMP '2040-04-20 00:00:00'))
SELECT as_of, table_name, count(*) FILTER (WHERE expires > as_of) AS rows_kept, count(*) FILTER (WHERE expires > as_of) AS rows_on_disk
FROM keys, instants GROUP BY as_of, table_name
