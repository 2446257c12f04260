-- The number of open connections is highest when one opens, or at midnight.
WITH sockets AS (
  SELECT project_id, websocket_id, min(timestamp) AS first, max(timestamp) AS last
  FROM operation_logs WHERE transport = 'ws' AND websocket_id IS NOT NULL GROUP BY ALL),
days AS (
  SELECT DISTINCT project_id, unnest(generate_series(first::DATE::TIMESTAMP, last::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM sockets),
instants AS (SELECT project_id, day, day AS moment FROM days UNION SELECT project_id, first::DATE::TIMESTAMP, first FROM sockets),
counted AS (
  SELECT i.project_id, i.day, i.moment, count(*) AS n FROM instants i
  JOIN sockets s ON s.project_id = i.project_id AND s.first <= i.moment AND s.last >= i.moment GROUP BY ALL)
SELECT c.project_id, c.day::DATE AS day, max(n) AS peak, arg_min(moment, row(-n, moment)) AS peak_at,
       (SELECT count(*) FROM sockets s WHERE s.project_id = c.project_id AND s.first::DATE = c.day) AS opened,
       (SELECT count(*) FROM sockets s WHERE s.project_id = c.project_id AND s.last::DATE = c.day) AS closed
FROM counted c GROUP BY c.project_id, c.day
