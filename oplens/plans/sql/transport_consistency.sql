-- Stored against derived transport per project.
SELECT project_id, transport, CASE WHEN websocket_id IS NOT NULL THEN 'ws' ELSE 'http' END AS derived_transport,
       count(*) AS "rows"
FROM operation_logs GROUP BY 1, 2, 3
