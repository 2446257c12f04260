-- Tenants by volume with their share of all rows.
SELECT project_id, "rows", "rows" / sum("rows") OVER () AS share,
       CAST(row_number() OVER (ORDER BY "rows" DESC, project_id ASC) AS INTEGER) AS rank
FROM (SELECT project_id, count(*) AS "rows" FROM operation_logs GROUP BY 1)
