-- The hot tenant's rows on 2040-03-01.
SELECT * FROM operation_logs
WHERE project_id = '3f6b2c1e-8d4a-4b7e-9c21-6a0d5e7f9b13'
  AND "timestamp" >= TIMESTAMP '2040-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2040-03-02 00:00:00'
