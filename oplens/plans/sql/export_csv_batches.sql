-- Every raw row, unchanged.
SELECT * FROM operation_logs
