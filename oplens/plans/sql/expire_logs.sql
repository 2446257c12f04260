-- Raw rows still within one calendar month of 2040-03-20 00:00:00.
SELECT * FROM operation_logs WHERE "timestamp" + INTERVAL 1 MONTH > TIMESTAMP '2040-03-20 00:00:00'
