WITH hours AS (
  SELECT project_id, date_trunc('hour', "timestamp") AS h, count(*) AS n, count(error) AS e
  FROM operation_logs GROUP BY ALL HAVING count(error) * 10 > count(*)),
runs AS (SELECT *, h - to_hours(row_number() OVER (PARTITION BY project_id ORDER BY h)) AS run FROM hours),
operations AS (
  SELECT r.project_id, r.run, count(DISTINCT coalesce(l.operation_name, l.parameterized_query_hash)) AS operations
  FROM runs r JOIN operation_logs l ON l.project_id = r.project_id AND date_trunc('hour', l."timestamp") = r.h
  WHERE l.error IS NOT NULL GROUP BY ALL)
SELECT project_id, min(h) AS started, max(h) + INTERVAL 1 HOUR AS ended, count(*) AS hours, sum(n)::BIGINT AS count,
       sum(e)::BIGINT AS err_count, any_value(operations) AS operations
FROM runs JOIN operations USING (project_id, run) GROUP BY project_id, run
