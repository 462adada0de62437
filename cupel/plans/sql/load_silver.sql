SELECT step, 'silver.' || feed AS table_name, 'loaded' AS status, bronze_rows AS rows_read, silver_rows AS rows_written
FROM table_sizes
