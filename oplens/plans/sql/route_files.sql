-- Target table of each batch file.
SELECT file_name, split_part(file_name, '-', 1) AS target_table,
       split_part(file_name, '-', 1) = 'operation_logs' AS known, count(*) AS lines
FROM log_csv_lines GROUP BY 1
