SELECT 'silver.' || feed AS table_name, silver_rows AS row_count
FROM table_sizes
